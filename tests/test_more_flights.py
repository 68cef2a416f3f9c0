"""Ground occupancy, level breaks, thinned tracks and shortest routes, by brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolake import jobs
from aerolake.plans import breaks, ground, network, thinning
from aerolake.plans.spatial import nearest_airport_for_grounded
from aerolake.sources.flights import silver_rows
from aerolake.sources.tables import FlightTables
from tests.conftest import data_dir


def covered_seconds(stays):
    """Per airport: stays, peak, its first second and how many there are."""
    count, seconds = Counter(), defaultdict(Counter)
    for iata, _, start, end in stays:
        count[iata] += 1
        seconds[iata].update(range(start, end + 1))
    out = set()
    for iata, covered in seconds.items():
        peak = max(covered.values())
        at = [second for second, n in covered.items() if n == peak]
        out.add((iata, count[iata], peak, min(at), len(at)))
    return out


def test_ground_occupancy(spark):
    draw = random.Random(1)
    stays = [(draw.choice("AAB"), str(i), start := draw.randint(-20, 60), start + draw.choice([0, 0, 1, 5, 30])) for i in range(60)] + [("C", "x", 5, 5)]
    table = spark.createDataFrame(stays, "iata string, id string, start bigint, end bigint").repartition(3)
    assert {tuple(r) for r in ground.ground_occupancy(table).collect()} == covered_seconds(stays)
    endless = spark.createDataFrame([("A", "x", 5, (1 << 63) - 1), ("A", "y", -(1 << 63), 4)], table.schema)
    assert ground.ground_occupancy(endless).first()["peak"] == 1


def test_ground_occupancy_of_reports(spark):
    tables = FlightTables(spark, data_dir("odd"))
    spans = {}
    for r in nearest_airport_for_grounded(silver_rows(tables), tables.airports).collect():
        low, high = spans.get((r["iata"], r["id"]), (r["time"], r["time"]))
        spans[r["iata"], r["id"]] = (min(low, r["time"]), max(high, r["time"]))
    got = {tuple(r) for r in jobs.airport_ground_occupancy(spark, data_dir("odd")).collect()}
    assert got == covered_seconds([(*key, *span) for key, span in spans.items()])


def all_cuts(counts):
    """Tries every set of breaks."""
    n = len(counts)
    price = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) * math.log(n)
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(np.array(counts, float), cuts)
            found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price, k, cuts))
    least = min(f[0] for f in found)
    return list(min(f[1:] for f in found if f[0] <= least * (1 + 1e-9) + 1e-12)[1])


def test_breaks_are_the_cheapest():
    draw = random.Random(2)
    for _ in range(60):
        level = [draw.choice([0, 3, 10, 50]) for _ in range(3)]
        counts = [level[i * 3 // 9] + draw.choice([0, 0, 1, 2]) for i in range(9)]
        assert breaks.level_breaks(np.array(counts)) == all_cuts(counts), counts
    assert breaks.level_breaks(np.array([4])) == breaks.level_breaks(np.array([2] * 30)) == []


def test_airline_activity_breaks(spark):
    # Made-up departures: X stops after ten days, Y starts then, Z flies once.
    rows = [("X", d) for d in range(1, 11) for _ in range(8)] + [("Y", d) for d in range(11, 21) for _ in range(4)] + [("Z", 3)]
    stamps = [(a, f"2026-01-{d:02} 12:00:00") for a, d in rows] + [("X", None)]
    table = spark.createDataFrame(stamps, "airline_icao string, at string").selectExpr("airline_icao", "cast(at as timestamp) as departure_ts")
    got = {(r[0], str(r[1]), r[2], r[3]) for r in breaks.airline_activity_breaks(table).collect() if r[0] != "Z"}
    assert got == {("X", "2026-01-11", 8.0, 0.0), ("Y", "2026-01-11", 0.0, 4.0)}
    assert breaks.airline_activity_breaks(table.limit(0)).collect() == []


def slow_km_off(point, start, end):
    """Distance from an arc, by trying many places on it."""
    if np.allclose(start, end, atol=1e-12):
        places = start[None]
    else:
        steps = np.linspace(0, 1, 20_001)[:, None]
        places = start * (1 - steps) + end * steps
        places /= np.linalg.norm(places, axis=1)[:, None]
    return 6371 * 2 * np.arcsin(np.linalg.norm(places - point, axis=1).min() / 2)


def test_distance_from_an_arc():
    draw = np.random.default_rng(3)
    for _ in range(40):
        near = thinning.unit_vectors(draw.normal(40, 0.5, 3), draw.normal(179.9, 0.5, 3))
        assert math.isclose(thinning.km_off(near[:1], near[1], near[2])[0], slow_km_off(*near), abs_tol=0.01)


def test_thinned_tracks(spark):
    removed = 0
    for row in jobs.simplified_tracks(spark, data_dir("odd")).join(jobs.flight_tracks(spark, data_dir("odd")).withColumnRenamed("points", "whole"), "id").collect():
        whole, kept = row["whole"], row["points"]
        assert row["track_points"] == len(whole) and kept[0] == whole[0] and kept[-1] == whole[-1]
        at = [whole.index(p) for p in kept]
        assert at == sorted(set(at))
        vectors = thinning.unit_vectors(*(np.array([p[c] for p in whole]) for c in ("latitude", "longitude")))
        stray = lambda low, high: thinning.km_off(vectors[low + 1 : high], vectors[low], vectors[high]).max(initial=0)
        assert all(stray(a, b) <= 1.001 for a, b in zip(at, at[1:]))
        assert all(stray(a, c) > 0.999 for a, _, c in zip(at, at[1:], at[2:]))
        removed += len(whole) - len(kept)
    assert removed > 0
    straight = np.array([[0.0, 179.0 + i / 10] for i in range(20)])
    assert thinning.kept_points(thinning.unit_vectors(*straight.T)) == [0, 19]


@pytest.mark.parametrize("n_legs", [12, 40])
def test_shortest_routes(spark, n_legs):
    draw = random.Random(n_legs)
    where = {c: (draw.uniform(-80, 80), draw.uniform(-180, 180)) for c in "ABCDEFGHIJ"}
    legs = {tuple(draw.sample(sorted(where), 2)) for _ in range(n_legs)}
    airports = spark.createDataFrame([(c, *p) for c, p in where.items()] + [("X", None, 1.0)], "iata string, latitude double, longitude double")
    flown = [*legs, ("A", "A"), ("A", "X"), ("?", "B"), *legs]
    lengths = network.route_lengths(spark.createDataFrame(flown, "origin_airport_iata string, destination_airport_iata string"), airports)
    km = {(r["src"], r["dst"]): r["km"] for r in lengths.collect()}
    assert set(km) == legs
    best = dict(km)
    for via, a, b in itertools.product(where, repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            best[a, b] = min(best.get((a, b), math.inf), best[a, via] + best[via, b])
    got = {(r["origin_iata"], r["destination_iata"]): r for r in network.shortest_routes(lengths).collect()}
    assert got.keys() == best.keys()
    for (a, b), r in got.items():
        way = [a, *r["stops"], b]
        assert math.isclose(r["distance_km"], best[a, b], rel_tol=1e-9)
        assert math.isclose(r["distance_km"], sum(km[leg] for leg in zip(way, way[1:])), rel_tol=1e-9)
