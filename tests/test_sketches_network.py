"""Sketches and route-network queries checked against brute-force computations
over the same clean rows (collected here only because the test data is small)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.sources.flights import silver_rows
from aerolake.sources.tables import FlightTables
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def clean_rows(spark, scale):
    return silver_rows(FlightTables(spark, data_dir(scale)))


def route_weights(spark, scale):
    rows = clean_rows(spark, scale).select("origin_airport_iata", "destination_airport_iata", "id").distinct().collect()
    w = Counter((r[0], r[1]) for r in rows)
    return w


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_matches_power_iteration(spark, scale):
    w = route_weights(spark, scale)
    nodes = sorted({a for a, _ in w} | {b for _, b in w})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for (a, _), c in w.items():
        out[a] += c
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        new = np.zeros(n)
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        for (a, b), c in w.items():
            new[idx[b]] += r[idx[a]] * c / out[a]
        new = (1 - 0.85) / n + 0.85 * (new + dangling / n)
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    got = {row["iata"]: row["rank"] for row in jobs.route_graph_pagerank(spark, data_dir(scale)).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], abs=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    w = route_weights(spark, scale)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in w:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["iata"]: (r["component"], r["size"]) for r in jobs.airport_connected_components(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_hops_match_breadth_first_search(spark, scale):
    clean = clean_rows(spark, scale)
    deps = Counter(r[0] for r in clean.select("origin_airport_iata", "id").distinct().collect())
    hub = min(deps, key=lambda k: (-deps[k], k))
    adj = defaultdict(set)
    for a, b in route_weights(spark, scale):
        adj[a].add(b)
    dist = {hub: 0}
    q = deque([hub])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r["iata"]: (r["hub"], r["hops"]) for r in jobs.min_hops_from_hub(spark, data_dir(scale)).collect()}
    assert got == {k: (hub, d) for k, d in dist.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bounds(spark, scale):
    exact = {
        r["airline_icao"]: r
        for r in clean_rows(spark, scale).groupBy("airline_icao").agg(
            F.count_distinct("registration").alias("registrations"), F.count_distinct("id").alias("flights")
        ).collect()
    }
    got = {r["airline_icao"]: r for r in jobs.approx_distinct_aircraft_per_airline(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        for c in ("registrations", "flights"):
            tol = 2 if e[c] < 40 else 0.05 * e[c]
            assert abs(got[k][c] - e[c]) <= tol


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, scale):
    from aerolake.operators.cleaning import airborne
    from aerolake.operators.zoning import assign_zone
    from aerolake.sources.zones import latest_zone_boxes

    t = FlightTables(spark, data_dir(scale))
    zoned = assign_zone(airborne(silver_rows(t)), latest_zone_boxes(t.zone_documents), axes="geographic")
    groups = defaultdict(list)
    for r in zoned.select("snapshot_id", "continent", "altitude").collect():
        groups[(r[0], r[1])].append(r[2])
    got = {(r[0], r[1]): r for r in jobs.approx_altitude_quantiles_per_zone(spark, data_dir(scale)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["rows"] == n
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][c]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{c} {v} not a value of the group"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_routes_bounds(spark, scale):
    rows = clean_rows(spark, scale).select("origin_airport_iata", "destination_airport_iata").collect()
    n = len(rows)
    counts = Counter((r[0], r[1]) for r in rows)
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_routes(spark, data_dir(scale)).collect()}
    for pair, c in counts.items():
        if c >= 0.001 * n:
            assert pair in got
        if c < 0.0005 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - counts[pair]) <= 0.0005 * n


@pytest.mark.parametrize("scale", SCALES)
def test_sample_sizes_and_membership(spark, scale):
    from aerolake.plans.sketches import SAMPLE_COLUMNS

    clean = clean_rows(spark, scale).select(*SAMPLE_COLUMNS)
    population = Counter(tuple(r) for r in clean.collect())
    per_airline = Counter(r[1] for r in population.elements())
    sample = Counter(tuple(r) for r in jobs.sample_reports_per_airline(spark, data_dir(scale)).collect())
    drawn = Counter()
    for row, k in sample.items():
        assert k <= population[row]
        drawn[row[1]] += k
    assert drawn == Counter({a: min(100, c) for a, c in per_airline.items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_latency_percentiles_within_rank_error(spark, scale):
    rows = FlightTables(spark, data_dir(scale)).manifests.collect()
    groups = defaultdict(list)
    for r in rows:
        delay = (r["landed_ts"] - r["taken_ts"]).total_seconds()
        groups[(r["feed"], r["landed_ts"].date())].append(int(delay))
    got = {(r["feed"], r["day"]): r for r in jobs.feed_latency_percentiles(spark, data_dir(scale)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["deliveries"] == n and got[key]["max_delay_s"] == values[-1]
        for q, c in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s"), (0.99, "p99_delay_s")):
            ranks = [i + 1 for i, x in enumerate(values) if x == got[key][c]]
            assert ranks and min(abs(rk - math.ceil(q * n)) for rk in ranks) <= 0.01 * n + 1e-9
