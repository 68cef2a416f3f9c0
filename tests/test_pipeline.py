"""The layered refresh: exact round trips, reruns, empty runs and failure isolation."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from aerolake.schema import SNAPSHOT_FLIGHT_SCHEMA
from aerolake.sources.flights import silver_rows
from aerolake.sources.tables import FlightTables
from tests.conftest import data_dir


def multiset(df, cols):
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple("NaN" if isinstance(v, float) and v != v else v for v in r)] += 1
    return out


@pytest.fixture(scope="module")
def odd_tables(spark):
    return FlightTables(spark, data_dir("odd"))


def test_write_snapshot_and_run_partitions(spark, tmp_path):
    import datetime as dt

    from aerolake.sinks.partitioned import with_run_partitions, write_snapshot

    ts = dt.datetime(2026, 3, 16, 6, 27, 39, 267999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    row = with_run_partitions(df, ts).first()
    assert (row["tech_year"], row["tech_month"], row["tech_day"], row["run"]) == (
        "2026", "2026-03", "2026-03-16", "20260316062739267")
    folder = write_snapshot(df, str(tmp_path), "ds", ts)
    assert folder.endswith("/ds/tech_year=2026/tech_month=2026-03/tech_day=2026-03-16/run=20260316062739267")
    assert spark.read.parquet(folder).count() == 2
    write_snapshot(df.where("false"), str(tmp_path), "ds", ts)
    assert spark.read.parquet(folder).count() == 0


def test_quarantine_is_written_with_counts(spark, tmp_path):
    from aerolake.sources.landed import ingest_with_quarantine, landed_line_rejects

    t = FlightTables(spark, data_dir("sf0.01"))
    records, counts = ingest_with_quarantine(t.landed_lines, str(tmp_path / "q"))
    quarantined = spark.read.parquet(str(tmp_path / "q" / "lines"))
    assert quarantined.count() == sum(r["lines"] for r in landed_line_rejects(t.landed_lines).collect())
    totals = counts.agg(F.sum("parsed_lines"), F.sum("rejected_lines")).first()
    assert totals[0] == records.count() and totals[1] == quarantined.count()


def test_merging_deliveries_one_at_a_time_equals_one_merge(spark, tmp_path):
    from aerolake.streaming.positions import read_positions, upsert_positions

    t = FlightTables(spark, data_dir("sf0.001"))
    clean = silver_rows(t)
    order = [r["snapshot_id"] for r in t.manifests.orderBy("landed_ts").collect()]
    one_by_one = str(tmp_path / "seq")
    for sid in order + order[:2]:  # in landed order, then two repeated merges
        upsert_positions(spark, clean.where(F.col("snapshot_id") == sid), one_by_one)
    at_once = str(tmp_path / "once")
    upsert_positions(spark, clean, at_once)
    cols = ["id", "snapshot_id", "time", "first_time", "latitude", "longitude", "altitude", "on_ground"]
    assert multiset(read_positions(spark, one_by_one), cols) == multiset(read_positions(spark, at_once), cols)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_dates_do_not_depend_on_the_session_time_zone(spark, zone):
    from aerolake import jobs

    folder = data_dir("odd")

    def snapshot(name):
        df = getattr(jobs, name)(spark, folder)
        out = []
        for r in df.collect():
            out.append(tuple(v.timestamp() if hasattr(v, "timestamp") and not isinstance(v, str) else v for v in r))
        return sorted(out, key=repr)

    names = ["write_dated_partitions", "daily_airline_activity", "hourly_zone_traffic", "late_snapshot_report"]
    base = {n: snapshot(n) for n in names}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        shifted = {n: snapshot(n) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base


def test_snapshot_refresh_run_writes_eight_datasets_under_one_stamp(spark):
    from aerolake import jobs

    folder = data_dir("sf0.001")
    report = jobs.snapshot_refresh_run(spark, folder).collect()
    assert len(report) == 8 and len({r["snapshot_id"] for r in report}) == 1
    assert {(r["layer"], r["dataset"]) for r in report} >= {("bronze", "flights"), ("silver", "flights")}
    stamps = {r["run"] for r in report}
    sid = report[0]["snapshot_id"]
    latest = FlightTables(spark, folder).manifests.orderBy(F.col("landed_ts").desc()).first()["snapshot_id"]
    assert sid == latest
    expected = jobs.write_dated_partitions(spark, folder).where(F.col("snapshot_id") == sid).first()["run"]
    assert stamps == {expected}
    assert all(r["error"] is None and r["path"].endswith(f"run={expected}") for r in report)


def test_publish_gold_layer_reports_six_datasets_per_snapshot(spark):
    from aerolake import jobs

    folder = data_dir("sf0.001")
    report = jobs.publish_gold_layer(spark, folder).collect()
    snapshots = FlightTables(spark, folder).manifests.select("snapshot_id").distinct().count()
    assert len(report) == 6 * snapshots
    assert all(r["error"] is None and r["row_count"] >= 0 for r in report)
    expected = {r["snapshot_id"]: r["count"] for r in jobs.most_active_airline(spark, folder).groupBy("snapshot_id").count().collect()}
    for r in report:
        if r["dataset"] == "most_active_airline":
            assert r["row_count"] == expected.get(r["snapshot_id"], 0)


def test_position_merges_and_rewrites_that_stop_halfway(spark, tmp_path, monkeypatch):
    from aerolake.streaming import positions

    clean = silver_rows(FlightTables(spark, data_dir("sf0.001")))
    folder, cols = str(tmp_path / "positions"), ["id", "snapshot_id", "time", "first_time"]
    half = clean.where("time % 2 = 0")
    positions.upsert_positions(spark, half, folder)
    # A merge that stopped: its rows are there, but not entered.
    positions.reduce_positions(clean).where("id < '8'").write.parquet(f"{folder}/stopped")
    assert multiset(positions.read_positions(spark, folder), cols) == multiset(positions.reduce_positions(half), cols)
    with monkeypatch.context() as stopped:
        stopped.setattr(positions, "_enter", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            positions.rewrite_positions(spark, folder)
    for _ in range(3):
        positions.upsert_positions(spark, clean, folder, rewrite_after=2)
    assert len(positions._parts(spark, folder)[1]) <= 2
    assert multiset(positions.read_positions(spark, folder), cols) == multiset(positions.reduce_positions(clean), cols)


def test_mended_lines_leave_the_quarantine(spark, tmp_path):
    from aerolake.sources.landed import ingest_with_quarantine

    folder = str(tmp_path / "q")
    for line, rejected in (("{cut off", 2), ("{}", 1)):  # made-up lines
        lines = spark.createDataFrame([(1, 1, line), (2, 1, "[]")], "snapshot_id long, line_no long, line string")
        ingest_with_quarantine(lines, folder)
        assert spark.read.parquet(f"{folder}/lines").count() == rejected


def test_ready_made_jobs_write_csv(spark):
    from aerolake import jobs

    cols = SNAPSHOT_FLIGHT_SCHEMA.fieldNames()
    folder = data_dir("sf0.001")
    assert multiset(jobs.load_silver_layer(spark, folder, "csv"), cols) == multiset(jobs.clean_flights(spark, folder), cols)
