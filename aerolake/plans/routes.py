"""Route indicators that need the airport, airline and aircraft-type dimensions.

These answer the questions the project states in prose (regional airlines, longest
routes, manufacturers, countries). Dimensions are a few hundred rows; after column
pruning Catalyst broadcasts them by its size estimate (autoBroadcastJoinThreshold),
falling back to a shuffle join if one ever outgrows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions.geo import haversine_km
from aerolake.operators.cleaning import airborne
from aerolake.operators.relational import count_by, top_n_per_group, top_one_per_group
from aerolake.schema import OTHER_ZONE
from aerolake.sql import haversine_sql, with_views


def _airport_side(airports: DataFrame, prefix: str) -> DataFrame:
    return airports.select(
        F.col("iata").alias(f"{prefix}_iata"),
        F.col("continent").alias(f"{prefix}_continent"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_lon"),
    )


def with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner-join origin and destination airports (exact codes)."""
    o = _airport_side(airports, "o")
    d = _airport_side(airports, "d")
    return flights.join(o, flights["origin_airport_iata"] == o["o_iata"]).join(
        d, flights["destination_airport_iata"] == d["d_iata"]
    )


def with_route_km(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights whose two airports have coordinates, with ``route_km``."""
    joined = with_airports(flights, airports).where(
        F.col("o_lat").isNotNull() & F.col("o_lon").isNotNull() & F.col("d_lat").isNotNull() & F.col("d_lon").isNotNull()
    )
    return joined.withColumn("route_km", haversine_km("o_lat", "o_lon", "d_lat", "d_lon"))


def ongoing_flight_durations(flights: DataFrame, departures: DataFrame, airports: DataFrame) -> DataFrame:
    """Per snapshot and origin continent, how long airborne flights have been under way:
    the mean over their reports in seconds, and the longest with its flight (ties: smallest
    id). Reports without a known departure, or older than it, do not count."""
    left = departures.where(F.col("departure_ts").isNotNull()).select("id", F.unix_seconds("departure_ts").alias("left_at"))
    origins = airports.select(F.col("iata").alias("origin_airport_iata"), "continent")
    rows = (
        airborne(flights).select("snapshot_id", "id", "time", "origin_airport_iata")
        .join(left, "id").where("time >= left_at")
        .join(origins, "origin_airport_iata", "left")
        .select("snapshot_id", F.coalesce("continent", F.lit(OTHER_ZONE)).alias("continent"), "id", (F.col("time") - F.col("left_at")).alias("duration"))
    )
    per_flight = rows.groupBy("snapshot_id", "continent", "id").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("duration").alias("total"), F.max("duration").alias("longest")
    )
    return per_flight.groupBy("snapshot_id", "continent").agg(
        F.count(F.lit(1)).alias("flights"),
        (F.sum("total") / F.sum("reports")).alias("average_duration"),
        F.min_by("id", F.struct(-F.col("longest"), F.col("id"))).alias("longest_id"),
        F.max("longest").alias("longest_duration"),
    )


def top_regional_airline(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per snapshot and continent, the airline with the most airborne flights that
    start and end in it (ties: smallest code)."""
    regional = with_airports(airborne(flights), airports).where(
        F.col("o_continent").isNotNull() & (F.col("o_continent") == F.col("d_continent"))
    )
    counts = count_by(regional.withColumnRenamed("o_continent", "continent"), ["snapshot_id", "continent", "airline_icao"])
    return top_one_per_group(
        counts, ["snapshot_id", "continent"], [-F.col("count"), F.col("airline_icao")], ["airline_icao", "count"]
    )


def longest_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per snapshot, the airborne flight with the greatest great-circle route,
    rounded to metres before ranking (ties: smallest id)."""
    routes = with_route_km(airborne(flights), airports).withColumn("distance_km", F.round("route_km", 3))
    return top_one_per_group(routes, ["snapshot_id"], [-F.col("distance_km"), F.col("id")], ["id", "distance_km"])


def avg_route_length_per_continent(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per snapshot and origin continent, mean great-circle route of airborne flights."""
    routes = with_route_km(airborne(flights), airports).where(F.col("o_continent").isNotNull())
    return routes.groupBy("snapshot_id", F.col("o_continent").alias("continent")).agg(
        F.round(F.avg("route_km"), 3).alias("average_km")
    )


def top_manufacturer(flights: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Per snapshot, the manufacturer with the most airborne flights over all its
    models (ties: smallest name)."""
    types = aircraft_types.select("aircraft_code", "manufacturer").where(F.col("manufacturer").isNotNull())
    made = airborne(flights).join(types, "aircraft_code")
    counts = count_by(made, ["snapshot_id", "manufacturer"])
    return top_one_per_group(
        counts, ["snapshot_id"], [-F.col("count"), F.col("manufacturer")], ["manufacturer", "count"]
    )


def top_models_per_country(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per snapshot and airline country, the three most used models, grounded rows
    included (ties: smaller code first)."""
    countries = airlines.select("airline_icao", "country").where(F.col("country").isNotNull())
    counts = count_by(flights.join(countries, "airline_icao"), ["snapshot_id", "country", "aircraft_code"])
    return top_n_per_group(
        counts, ["snapshot_id", "country"], [F.col("count").desc(), F.col("aircraft_code")], 3
    ).select("snapshot_id", "country", "aircraft_code", "count")


_ROUTES = f"""
SELECT f.*, o.continent AS o_continent, d.continent AS d_continent,
       {haversine_sql('o.latitude', 'o.longitude', 'd.latitude', 'd.longitude')} AS route_km
FROM clean_flights f JOIN airports o ON f.origin_airport_iata = o.iata
JOIN airports d ON f.destination_airport_iata = d.iata
WHERE f.on_ground = 0 AND o.latitude IS NOT NULL AND o.longitude IS NOT NULL
  AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
"""

TOP_REGIONAL_AIRLINE_SQL = with_views(
    """
SELECT snapshot_id, continent, arg_min(airline_icao, (-n, airline_icao)) AS airline_icao, max(n) AS count
FROM (SELECT f.snapshot_id, o.continent, f.airline_icao, count(*) AS n
      FROM clean_flights f JOIN airports o ON f.origin_airport_iata = o.iata
      JOIN airports d ON f.destination_airport_iata = d.iata
      WHERE f.on_ground = 0 AND o.continent IS NOT NULL AND o.continent = d.continent GROUP BY ALL)
GROUP BY snapshot_id, continent
""",
    "clean_flights",
)

LONGEST_ROUTE_SQL = with_views(
    f"""
SELECT snapshot_id, arg_min(id, (-round(route_km, 3), id)) AS id, max(round(route_km, 3)) AS distance_km
FROM ({_ROUTES}) GROUP BY snapshot_id
""",
    "clean_flights",
)

AVG_ROUTE_LENGTH_PER_CONTINENT_SQL = with_views(
    f"""
SELECT snapshot_id, o_continent AS continent, round(avg(route_km), 3) AS average_km
FROM ({_ROUTES}) WHERE o_continent IS NOT NULL GROUP BY ALL
""",
    "clean_flights",
)

TOP_MANUFACTURER_SQL = with_views(
    """
SELECT snapshot_id, arg_min(manufacturer, (-n, manufacturer)) AS manufacturer, max(n) AS count
FROM (SELECT snapshot_id, t.manufacturer, count(*) AS n FROM clean_flights f
      JOIN aircraft_types t USING (aircraft_code)
      WHERE f.on_ground = 0 AND t.manufacturer IS NOT NULL GROUP BY ALL)
GROUP BY snapshot_id
""",
    "clean_flights",
)

TOP_MODELS_PER_COUNTRY_SQL = with_views(
    """
SELECT snapshot_id, country, aircraft_code, count FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, country ORDER BY count DESC, aircraft_code) AS rn
  FROM (SELECT snapshot_id, a.country, aircraft_code, count(*) AS count
        FROM clean_flights f JOIN airlines a USING (airline_icao) WHERE a.country IS NOT NULL GROUP BY ALL))
WHERE rn <= 3
""",
    "clean_flights",
)


def airline_fleet_mix(flights: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Per airline, airborne reports by manufacturer and wake class, with each
    combination's share of the airline's airborne reports. Unknown models form the
    null manufacturer and wake class."""
    types = aircraft_types.select("aircraft_code", "manufacturer", "wake_class")
    rows = airborne(flights).select("airline_icao", "aircraft_code").join(types, "aircraft_code", "left")
    counts = rows.groupBy("airline_icao", "manufacturer", "wake_class").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("airline_icao"))
    return counts.withColumn("share", F.col("rows") / total)


AIRLINE_FLEET_MIX_SQL = with_views(
    """
SELECT *, rows / sum(rows) OVER (PARTITION BY airline_icao) AS share FROM (
  SELECT airline_icao, t.manufacturer, t.wake_class, count(*) AS rows
  FROM clean_flights c LEFT JOIN aircraft_types t USING (aircraft_code) WHERE c.on_ground = 0 GROUP BY 1, 2, 3)
""",
    "clean_flights",
)

ONGOING_FLIGHT_DURATIONS_SQL = with_views(
    """
SELECT snapshot_id, continent, count(DISTINCT id) AS flights, avg(duration) AS average_duration,
       arg_min(id, (-duration, id)) AS longest_id, max(duration) AS longest_duration
FROM (SELECT c.snapshot_id, COALESCE(a.continent, 'other') AS continent, c.id, c.time - epoch_us(d.departure_ts) // 1000000 AS duration
      FROM clean_flights c JOIN flight_departures d USING (id) LEFT JOIN airports a ON a.iata = c.origin_airport_iata
      WHERE c.on_ground = 0)
WHERE duration >= 0 GROUP BY ALL
""",
    "clean_flights",
)
