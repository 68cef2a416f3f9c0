"""Arrival forecasts: which flights get one, how good they are and what they may use."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import arrivals
from aerolake.session import lake_root
from aerolake.sources.flights import silver_rows
from aerolake.sources.tables import FlightTables
from tests.conftest import data_dir

WEEK = dt.timedelta(7)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecasts_of_the_latest_week(spark, scale):
    folder = data_dir(scale)
    got = {r["past_flight_id"]: r for r in jobs.arrival_time_forecast(spark, folder).collect()}
    past = FlightTables(spark, folder).past_flights.collect()
    cutoff = max(r["departure_ts"] for r in past if r["departure_ts"]) - WEEK
    assert set(got) == {r["past_flight_id"] for r in past if r["departure_ts"] and r["departure_ts"] > cutoff and r["arrival_ts"]}
    assert all(r["predicted_arrival_ts"] >= r["departure_ts"] for r in got.values())
    close = [abs(r["predicted_arrival_ts"] - r["arrival_ts"]) <= 0.2 * (r["arrival_ts"] - r["departure_ts"]) for r in got.values()]
    assert sum(close) >= 0.9 * len(close) > 0


def test_forecasts_of_flights_in_the_air(spark):
    folder = data_dir("odd")
    jobs.arrival_time_forecast(spark, folder)
    stored = spark.read.parquet(f"{lake_root(spark, folder)}/arrival_forecasts")
    got = stored.where(F.col("run") == stored.agg(F.max("run")).first()[0]).collect()
    tables, last = FlightTables(spark, folder), {}
    for r in silver_rows(tables).collect():
        seen = (r["time"], r["snapshot_id"])
        if r["id"] not in last or seen > last[r["id"]][0]:
            last[r["id"]] = (seen, {r["on_ground"]})
        elif seen == last[r["id"]][0]:
            last[r["id"]][1].add(r["on_ground"])
    left = {r["id"] for r in tables.departures.collect() if r["departure_ts"]}
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids)) > 0
    assert {i for i in left if i in last and last[i][1] == {0}} <= set(ids) <= {i for i in left if i in last and 0 in last[i][1]}


def test_forecasts_never_use_the_arrivals_they_predict(spark):
    tables = FlightTables(spark, data_dir("sf0.001"))
    past = tables.past_flights
    latest = past.agg(F.max("departure_ts")).first()[0]
    later = past.withColumn("arrival_ts", F.when(F.col("arrival_ts") > F.lit(latest - WEEK), F.col("arrival_ts") + F.expr("interval 9 hours")).otherwise(F.col("arrival_ts")))
    first, second = ({(r[0], r[3]) for r in arrivals.checked_forecasts(p, tables.airports).collect()} for p in (past, later))
    assert first == second


def test_unknown_places_and_no_history(spark):
    """Made-up flights: a known route, a number seen before, a new airline, nothing known."""
    schema = "airline_icao string, number string, origin_airport_iata string, destination_airport_iata string, departure_ts timestamp, arrival_ts timestamp"
    left, hours = dt.datetime(2026, 1, 5), lambda n: dt.datetime(2026, 1, 5) + dt.timedelta(hours=n)
    airports = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 10.0), ("C", 0.0, 30.0), ("D", None, None)], "iata string, latitude double, longitude double")
    past = [("X", "1", "A", "B", left, hours(2)), ("X", "2", "A", "C", left, hours(5)), ("X", "3", "A", "D", left, hours(9)), ("X", "4", "A", None, left, left)]
    flights = [("X", "9", "B", "C", left, None), ("X", "3", "A", "D", left, None), ("Y", None, "A", None, left, None), (None, None, None, None, left, None)]
    flights = spark.createDataFrame(flights, schema).drop("arrival_ts")
    got = arrivals.forecast_arrivals(flights, spark.createDataFrame(past, schema), airports).collect()
    took = {r["number"] or r["airline_icao"]: (r["predicted_arrival_ts"] - left).total_seconds() / 3600 for r in got}
    assert took == {"9": pytest.approx(3.5, abs=0.01), "3": 9.0, "Y": 5.0, None: 5.0}
    none = arrivals.forecast_arrivals(flights, spark.createDataFrame([], schema), airports).collect()
    assert [r["predicted_arrival_ts"] for r in none] == [left] * 4
    assert arrivals.checked_forecasts(spark.createDataFrame([], schema + ", past_flight_id long"), airports).count() == 0
