"""Punctuality of airlines and changes in the fields of landed records."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from aerolake import jobs
from aerolake.plans import drift, punctuality
from aerolake.schema import SERVICE_FIELDS
from aerolake.sources.landed import classify_lines
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_punctuality_matches_reference_sql(spark, duck_cache, scale):
    folder = data_dir(scale)
    result = jobs.airline_punctuality(spark, folder)
    assert_same_rows(result, duck_cache(folder).execute(f"SELECT {', '.join(result.columns)} FROM ({punctuality.AIRLINE_PUNCTUALITY_SQL})").fetchall())


def test_usual_delay(spark):
    """Made-up delays that crowd into few seconds, early ones among them."""
    draw = random.Random(2)
    slot = dt.datetime(2026, 3, 1, 23, 59, tzinfo=dt.UTC)
    delays = defaultdict(list)
    for _ in range(400):
        delays[draw.choice("AAAAB")].append(draw.choice([-2_000_000, 0, 899_999_999, 900_000_000]) + draw.randint(0, 9) * 150_000)
    delays[None] = [5]
    rows = [(a, slot, slot + dt.timedelta(microseconds=d), None, None) for a, own in delays.items() for d in own] + [("C", slot, None, None, None), ("C", slot, None, None, "X")]
    past = spark.createDataFrame(rows, "airline_icao string, scheduled_departure_ts timestamp, departure_ts timestamp, arrival_ts timestamp, destination_airport_iata string")
    none = spark.createDataFrame([], "id string, airline_icao string, scheduled_departure_ts timestamp, departure_ts timestamp")
    got = {r["airline_icao"]: r for r in punctuality.airline_punctuality(past, none.drop("airline_icao"), none.select("id", "airline_icao")).collect()}
    for airline, own in delays.items():
        least = min(d for d in own if 10 * sum(e <= d for e in own) >= 9 * len(own))
        assert got[airline]["p90_delay_s"] == least / 1e6 and got[airline]["week"] == dt.date(2026, 2, 23)
        assert got[airline]["on_time_share"] == pytest.approx(sum(d < 900_000_000 for d in own) / len(own))
    assert got["C"][2:] == (2, 1, None, None, None)


def fields_of(line):
    """Fields and types of one record, read by another JSON parser."""
    kinds = {bool: "boolean", str: "string", list: "array", dict: "object", type(None): "null", int: "integer", float: "fraction"}
    pairs = []

    def keep(found):
        pairs[:] = found
        return dict(found)

    json.loads(line, object_pairs_hook=keep)
    return {(k, kinds[type(v)]) for k, v in pairs} | {(f, "missing") for f in SERVICE_FIELDS if f not in dict(pairs)}


def expected_drift(lines, taken):
    seen = defaultdict(list)
    for snapshot, line in lines:
        for found in fields_of(line):
            seen[found].append(snapshot)
    out = []
    for (field, kind), snapshots in seen.items():
        times = [taken[s] for s in snapshots if s in taken]
        out.append((field, kind, field in SERVICE_FIELDS, len(snapshots), len(set(snapshots)), min(times, default=None), max(times, default=None)))
    return out


def test_fields_of_made_up_records(spark):
    lines = ['{"id": "1", "new": 12345678901234567890123456789012345678901234567890, "time": -3}', '{"id": 1.0, "new": 1e3, "time": NaN}',
             '{"\\u0069d": null, "a b": [1, {"id": 2}], "A B": {}, "x.y": true, "": false}', '{"id": "a", "id": 1, "id": 2}', "{}", '{"latitude" :-0.5, "id":"NaN"}']
    rows = [(i % 2, i, line) for i, line in enumerate(lines)] * 2 + [(0, 90, "[1]"), (0, 91, ""), (0, 92, '{"id": ')]
    time = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
    manifests = spark.createDataFrame([(0, "f", time, time, "jsonl", "p")], "snapshot_id long, feed string, taken_ts timestamp, landed_ts timestamp, format string, path string")
    got = drift.landed_schema_drift(spark.createDataFrame(rows, "snapshot_id long, line_no long, line string"), manifests)
    assert_same_rows(got, expected_drift([(i % 2, line) for i, line in enumerate(lines)], {0: time}))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fields_of_landed_records(spark, scale):
    lines = classify_lines(spark.read.parquet(f"{data_dir(scale)}/landed_lines.parquet")).where("reason is null")
    deliveries = spark.read.parquet(f"{data_dir(scale)}/snapshot_manifests.parquet").orderBy("landed_ts", "taken_ts").collect()
    taken = {r["snapshot_id"]: r["taken_ts"] for r in reversed(deliveries)}
    expected = expected_drift([(r["snapshot_id"], r["line"]) for r in lines.collect()], taken)
    assert_same_rows(jobs.landed_schema_drift(spark, data_dir(scale)), expected)
