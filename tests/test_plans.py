"""Physical plans keep their scale properties: built-in expressions only, cleaning
pushed into the scan, small dimensions broadcast, per-group limits applied before
the shuffle, and no global sort where a grouped one suffices."""

from __future__ import annotations

import pytest

from aerolake import jobs
from tests.conftest import data_dir

PLAN_QUERIES = [
    "most_active_airline", "most_active_airline_per_continent", "longest_flight",
    "avg_flight_duration_per_continent", "aircraft_manufacturer", "top_3_aircraft_models",
    "assign_zone_as_coded", "top_regional_airline", "longest_route", "avg_route_length_per_continent",
    "top_manufacturer", "top_models_per_country", "snapshot_validation_report", "busiest_airports",
    "hourly_zone_traffic", "traffic_rollup", "nearest_airport_for_grounded", "proximity_conflicts",
    "sample_reports_per_airline", "unknown_code_report", "flight_tracks",
]


def plan(spark, name: str, scale: str = "sf0.001") -> str:
    df = getattr(jobs, name)(spark, data_dir(scale))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_evaluation(spark, name):
    text = plan(spark, name)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_cleaning_reaches_the_scan(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan(spark, "most_active_airline")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "PushedFilters: [IsNotNull(aircraft_code), Not(In(aircraft_code" in text
    assert "EqualTo(on_ground,0)" in text


@pytest.mark.parametrize("name", ["top_regional_airline", "longest_route", "top_manufacturer", "top_models_per_country"])
def test_dimensions_are_broadcast(spark, name):
    text = plan(spark, name)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["top_3_aircraft_models", "sample_reports_per_airline", "most_active_airline", "longest_flight"])
def test_group_limits_run_before_the_shuffle(spark, name):
    limits = [line for line in plan(spark, name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)
    assert any(line.rstrip().endswith("Final") for line in limits)


def test_top_models_needs_no_global_sort(spark):
    assert "rangepartitioning" not in plan(spark, "top_3_aircraft_models").lower()


@pytest.mark.parametrize(
    "name", ["nearest_airport_for_grounded", "airport_movements", "speed_outliers_by_model", "altitude_anomaly_scores"]
)
def test_flight_rows_stay_where_they_are_when_the_other_side_is_small(spark, name):
    """With a limit below the size of the flight table, as with any large history."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        text = plan(spark, name, "sf0.01")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    joins = [line for line in text.splitlines() if "SortMergeJoin" in line]
    assert not [line for line in joins if "snapshot_id" not in line]


def test_observed_spans_do_not_copy_rows(spark):
    plan = jobs.flight_observed_span(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
