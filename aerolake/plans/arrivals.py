"""When flights that have left will land, learned from past flights.

Flight time follows the distance between the two airports. A line is fitted through the
median flight time of each band of distance, so that single wrong arrival times don't bend
it. Flights of unknown length take the usual time of their number, origin or of all flights.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import haversine_km, in_valid_range
from aerolake.operators.relational import top_one_per_group

BAND_KM = 500
CHECKED_DAYS = 7

# Past flights that tell how long one takes where its distance is unknown, most specific first.
TIME_EVIDENCE = {"number": ["airline_icao", "number", "origin_airport_iata"], "origin": ["origin_airport_iata"]}


def _with_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds ``km`` between origin and destination, null where either place is not known."""
    placed = airports.where(in_valid_range())
    for end in ("origin", "destination"):
        place = placed.select(F.col("iata").alias(f"{end}_airport_iata"), F.col("latitude").alias(f"{end}_lat"), F.col("longitude").alias(f"{end}_lon"))
        flights = flights.join(place, f"{end}_airport_iata", "left")
    km = haversine_km("origin_lat", "origin_lon", "destination_lat", "destination_lon")
    return flights.withColumn("km", km).drop("origin_lat", "origin_lon", "destination_lat", "destination_lon")


def _median(seconds: str) -> Column:
    return F.percentile_approx(seconds, 0.5, 1000).cast("double")


def forecast_arrivals(flights: DataFrame, history: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds ``predicted_arrival_ts`` to flights that have left.

    Both tables have ``airline_icao``, ``number``, both airports and ``departure_ts``; ``history``
    also has ``arrival_ts``, and rows without a positive flight time teach nothing. A forecast is
    never null and never before the departure, which it equals if there is no history."""
    took = (F.unix_micros("arrival_ts") - F.unix_micros("departure_ts")) / 1_000_000
    known = _with_distance(history.withColumn("seconds", took).where("seconds > 0"), airports)
    bands = known.where("km is not null").groupBy(F.floor(F.col("km") / BAND_KM)).agg(F.avg("km").alias("km"), _median("seconds").alias("seconds"))
    line = bands.agg(F.regr_slope("seconds", "km").alias("slope"), F.regr_intercept("seconds", "km").alias("start")).first()
    overall = known.agg(_median("seconds")).first()[0]
    found = _with_distance(flights, airports)
    by_distance = F.lit(line["start"]).cast("double") + F.lit(line["slope"]).cast("double") * F.col("km")
    steps = [F.when(by_distance > 0, by_distance)]
    for name, keys in TIME_EVIDENCE.items():
        found = found.join(known.groupBy(*keys).agg(_median("seconds").alias(f"_{name}")), keys, "left")
        steps.append(F.col(f"_{name}"))
    seconds = F.coalesce(*steps, F.lit(overall).cast("double"), F.lit(0.0))
    arrival = F.timestamp_micros(F.unix_micros("departure_ts") + (seconds * 1_000_000).cast("long"))
    return found.select(*flights.columns, arrival.alias("predicted_arrival_ts"))


def checked_forecasts(past_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Forecasts for the latest week of past flights, beside their true arrivals.

    Only flights that had landed when that week began are learned from."""
    left = F.unix_micros("departure_ts")
    latest = past_flights.agg(F.max(left)).first()[0]
    cutoff = F.lit(None if latest is None else latest - CHECKED_DAYS * 86_400_000_000).cast("long")
    week = past_flights.where((left > cutoff) & F.col("arrival_ts").isNotNull())
    history = past_flights.where(F.unix_micros("arrival_ts") <= cutoff)
    return forecast_arrivals(week, history, airports).select("past_flight_id", "departure_ts", "arrival_ts", "predicted_arrival_ts")


def current_forecasts(clean: DataFrame, departures: DataFrame, past_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """A forecast for every flight that was in the air when last seen and whose departure is known."""
    columns = ["airline_icao", "number", "origin_airport_iata", "destination_airport_iata", "on_ground"]
    last = top_one_per_group(clean, ["id"], [-F.col("time"), -F.col("snapshot_id"), *map(F.col, columns)], [*columns, "time"])
    flying = last.where("on_ground = 0").join(departures.where("departure_ts is not null").select("id", "departure_ts"), "id")
    return forecast_arrivals(flying.drop("on_ground").withColumnRenamed("time", "last_seen"), past_flights, airports)


def write_forecasts(forecasts: DataFrame, path: str) -> str:
    """Adds the forecasts to the table at ``path`` as a run of their own; returns the run's stamp.

    Readers take the greatest ``run``; earlier ones stay for comparison."""
    run = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    forecasts.write.parquet(f"{path}/run={run}")
    return run
