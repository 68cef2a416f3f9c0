"""The six snapshot indicators of the project, as its code computes them.

Input is clean flight rows carrying ``snapshot_id``; every indicator is computed per
snapshot in one plan, so a backfill over many snapshots is one job per indicator.
Names follow the datasets the project publishes, even where they mislead: the
"longest flight" is the latest report, the "flight duration" is a mean report time,
and the "manufacturer" is an aircraft model code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.cleaning import airborne
from aerolake.operators.relational import count_by, keep_max, mean_by, top_n_per_group, top_one_per_group
from aerolake.operators.zoning import assign_zone
from aerolake.schema import SERVICE_FIELDS
from aerolake.sql import with_views, zone_of


def most_active_airline(flights: DataFrame) -> DataFrame:
    """Per snapshot, every airline_icao tied for the most airborne rows."""
    counts = count_by(airborne(flights), ["snapshot_id", "airline_icao"])
    return keep_max(counts, "count", partition=["snapshot_id"]).select("snapshot_id", "airline_icao", "count")


def most_active_airline_per_continent(flights: DataFrame, boxes: DataFrame, axes: str = "as_coded") -> DataFrame:
    """Per snapshot and zone of current position, the airline with the most airborne
    rows (ties: smallest code)."""
    return busiest_airline_by_zone(assign_zone(flights, boxes, axes=axes))


def busiest_airline_by_zone(zoned: DataFrame) -> DataFrame:
    """The same for rows that carry their zone as ``continent``."""
    counts = count_by(airborne(zoned), ["snapshot_id", "continent", "airline_icao"])
    return top_one_per_group(
        counts, ["snapshot_id", "continent"], [-F.col("count"), F.col("airline_icao")], ["airline_icao", "count"]
    )


def longest_flight(flights: DataFrame) -> DataFrame:
    """Per snapshot, the whole row with the greatest time (ties: smallest id).

    Ranked with ``row_number`` rather than a negated sort key, so that no time value
    can overflow; Spark keeps one row per snapshot and task before the shuffle."""
    top = top_n_per_group(flights, ["snapshot_id"], [F.col("time").desc(), F.col("id")], 1)
    return top.select("snapshot_id", *SERVICE_FIELDS)


def avg_flight_duration_per_continent(flights: DataFrame, boxes: DataFrame, axes: str = "as_coded") -> DataFrame:
    """Per snapshot and zone, the mean report time over all clean rows."""
    return mean_time_by_zone(assign_zone(flights, boxes, axes=axes))


def mean_time_by_zone(zoned: DataFrame) -> DataFrame:
    """The same for rows that carry their zone as ``continent``."""
    return mean_by(zoned, ["snapshot_id", "continent"], "time", "average_duration")


def aircraft_manufacturer(flights: DataFrame) -> DataFrame:
    """Per snapshot, the aircraft model code with the most airborne rows (ties:
    smallest code)."""
    counts = count_by(airborne(flights), ["snapshot_id", "aircraft_code"])
    return top_one_per_group(
        counts, ["snapshot_id"], [-F.col("count"), F.col("aircraft_code")], ["aircraft_code", "count"]
    )


def top_3_aircraft_models(flights: DataFrame) -> DataFrame:
    """Per snapshot and airline_iata, up to three most used models, grounded rows
    included (ties: smaller code first)."""
    counts = count_by(flights, ["snapshot_id", "airline_iata", "aircraft_code"])
    return top_n_per_group(
        counts, ["snapshot_id", "airline_iata"], [F.col("count").desc(), F.col("aircraft_code")], 3
    ).select("snapshot_id", "airline_iata", "aircraft_code", "count")


def zone_labels(flights: DataFrame, boxes: DataFrame, axes: str) -> DataFrame:
    """Every clean row with its zone: snapshot_id, id, time, latitude, longitude, continent."""
    return assign_zone(
        flights.select("snapshot_id", "id", "time", "latitude", "longitude"), boxes, axes=axes
    )


# Indicator name -> (function, needs zone boxes); the order is the publishing order.
GOLD_INDICATORS = {
    "most_active_airline": (most_active_airline, False),
    "most_active_airline_per_continent": (most_active_airline_per_continent, True),
    "longest_flight": (longest_flight, False),
    "avg_flight_duration_per_continent": (avg_flight_duration_per_continent, True),
    "aircraft_manufacturer": (aircraft_manufacturer, False),
    "top_3_aircraft_models": (top_3_aircraft_models, False),
}


def gold_indicator(name: str, flights: DataFrame, boxes: DataFrame) -> DataFrame:
    fn, zoned = GOLD_INDICATORS[name]
    return fn(flights, boxes) if zoned else fn(flights)


# Reference SQL (DuckDB) for each indicator over the same tables.
MOST_ACTIVE_AIRLINE_SQL = with_views(
    """
SELECT snapshot_id, airline_icao, count FROM (
  SELECT *, max(count) OVER (PARTITION BY snapshot_id) AS top
  FROM (SELECT snapshot_id, airline_icao, count(*) AS count
        FROM clean_flights WHERE on_ground = 0 GROUP BY snapshot_id, airline_icao))
WHERE count = top
""",
    "clean_flights",
)

MOST_ACTIVE_AIRLINE_PER_CONTINENT_SQL = with_views(
    f"""
SELECT snapshot_id, continent, arg_min(airline_icao, (-n, airline_icao)) AS airline_icao, max(n) AS count
FROM (SELECT snapshot_id, {zone_of('latitude', 'longitude')} AS continent, airline_icao, count(*) AS n
      FROM clean_flights WHERE on_ground = 0 GROUP BY ALL)
GROUP BY snapshot_id, continent
""",
    "clean_flights",
    "latest_zone_boxes",
)

LONGEST_FLIGHT_SQL = with_views(
    """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY time DESC, id) AS rn FROM clean_flights)
WHERE rn = 1
""",
    "clean_flights",
)

AVG_FLIGHT_DURATION_PER_CONTINENT_SQL = with_views(
    f"""
SELECT snapshot_id, continent, avg(time) AS average_duration
FROM (SELECT snapshot_id, time, {zone_of('latitude', 'longitude')} AS continent FROM clean_flights)
GROUP BY ALL
""",
    "clean_flights",
    "latest_zone_boxes",
)

AIRCRAFT_MANUFACTURER_SQL = with_views(
    """
SELECT snapshot_id, arg_min(aircraft_code, (-n, aircraft_code)) AS aircraft_code, max(n) AS count
FROM (SELECT snapshot_id, aircraft_code, count(*) AS n FROM clean_flights WHERE on_ground = 0 GROUP BY ALL)
GROUP BY snapshot_id
""",
    "clean_flights",
)

TOP_3_AIRCRAFT_MODELS_SQL = with_views(
    """
SELECT snapshot_id, airline_iata, aircraft_code, count FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, airline_iata ORDER BY count DESC, aircraft_code) AS rn
  FROM (SELECT snapshot_id, airline_iata, aircraft_code, count(*) AS count FROM clean_flights GROUP BY ALL))
WHERE rn <= 3
""",
    "clean_flights",
)

ASSIGN_ZONE_AS_CODED_SQL = with_views(
    f"SELECT snapshot_id, id, time, latitude, longitude, {zone_of('latitude', 'longitude')} AS continent "
    "FROM clean_flights",
    "clean_flights",
    "latest_zone_boxes",
)

ASSIGN_ZONE_GEOGRAPHIC_SQL = with_views(
    f"SELECT snapshot_id, id, time, latitude, longitude, {zone_of('longitude', 'latitude')} AS continent "
    "FROM clean_flights",
    "clean_flights",
    "latest_zone_boxes",
)
