"""Flight tracks: each id's positions across snapshots, in time order.

A point is a distinct (time, latitude, longitude, altitude) of an id with a position
on the globe; points are ordered by time, latitude, longitude. Consecutive-point
measures pair each point with its predecessor through
:func:`aerolake.operators.sequences.with_previous`, which range-partitions the points
so that one id with very many points is split over many tasks. Only the track
assembly itself, whose output is one array per flight, gathers a flight's points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import haversine_km, in_valid_range
from aerolake.operators.sequences import fill_forward, with_previous
from aerolake.operators.zoning import assign_zone
from aerolake.schema import KM_PER_NAUTICAL_MILE
from aerolake.sql import haversine_sql, with_views, zone_of

POINT = ("time", "latitude", "longitude", "altitude")


def track_points(clean: DataFrame) -> DataFrame:
    """Distinct points of every flight: id, time, latitude, longitude, altitude."""
    return clean.where(in_valid_range()).select("id", *POINT).distinct()


def consecutive_points(points: DataFrame) -> DataFrame:
    """Each point with the previous point of its flight (null for the first)."""
    return with_previous(points, "id", ["time", "latitude", "longitude", "altitude"], list(POINT))


def flight_tracks(clean: DataFrame) -> DataFrame:
    """Per flight: its ordered points as an array of structs, and their number."""
    pts = track_points(clean)
    tracks = pts.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(*POINT))).alias("points"))
    return tracks.select("id", "points", F.size("points").alias("n_points"))


def track_distance_per_flight(clean: DataFrame) -> DataFrame:
    """Per flight: points and the great-circle length of its track."""
    legs = consecutive_points(track_points(clean)).withColumn(
        "leg_km", haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    )
    return legs.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("track_km"),
    )


def position_jumps(clean: DataFrame, max_speed_kt: float = 1200.0) -> DataFrame:
    """Consecutive points of a flight (different times) implying more than
    ``max_speed_kt`` knots."""
    legs = consecutive_points(track_points(clean)).where(
        F.col("prev_time").isNotNull() & (F.col("prev_time") != F.col("time"))
    )
    km = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    hours = F.try_subtract(F.col("time"), F.col("prev_time")) / F.lit(3600.0)
    speed = km / F.lit(KM_PER_NAUTICAL_MILE) / hours
    return legs.select(
        "id", F.col("prev_time").alias("from_time"), F.col("time").alias("to_time"),
        km.alias("distance_km"), speed.alias("speed_kt"),
    ).where(F.col("speed_kt") > max_speed_kt)


def zone_transitions(clean: DataFrame, boxes: DataFrame) -> DataFrame:
    """Consecutive points of a flight whose geographic zones differ."""
    zoned = assign_zone(track_points(clean), boxes, axes="geographic", out="zone")
    steps = with_previous(zoned, "id", ["time", "latitude", "longitude", "altitude"], ["time", "zone"])
    return steps.where(F.col("prev_zone").isNotNull() & (F.col("prev_zone") != F.col("zone"))).select(
        "id", F.col("prev_time").alias("from_time"), F.col("time").alias("to_time"),
        F.col("prev_zone").alias("from_zone"), F.col("zone").alias("to_zone"),
    )


def holding_pattern_candidates(clean: DataFrame, min_turn_deg: int = 360) -> DataFrame:
    """Flights whose headings, in time order, turn through at least ``min_turn_deg``
    in total; each step turns by the shorter way, in [-180, 180)."""
    pts = with_previous(clean.select("id", "time", "heading").distinct(), "id", ["time", "heading"], ["heading"])
    turns = pts.select("id", (F.pmod(F.try_add(F.try_subtract(F.col("heading"), F.col("prev_heading")), F.lit(540)), F.lit(360)) - 180).alias("turn"))
    totals = turns.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.coalesce(F.sum("turn"), F.lit(0)).cast("bigint").alias("total_turn_deg"),
    )
    return totals.where(F.abs("total_turn_deg") >= min_turn_deg)


LEG_ORDER = ("time", "latitude", "longitude", "altitude", "on_ground")


def flight_legs(clean: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Each flight's track cut into legs: a leg starts at a flight's first point, after
    a gap of more than ``max_gap_s`` seconds, or where on_ground changes. Per leg:
    start and end time, points, ground state and great-circle length.

    Points are distinct (time, position, altitude, on_ground) of an id with a position
    on the globe. Both the predecessor of each point and the leg it belongs to are
    found with range-partitioned operators, so a flight with very many points is
    split over many tasks."""
    pts = clean.where(in_valid_range()).select("id", *LEG_ORDER).distinct()
    steps = with_previous(pts, "id", list(LEG_ORDER), ["time", "latitude", "longitude", "on_ground"])
    starts = (
        F.col("prev_time").isNull()
        | F.coalesce(F.try_subtract(F.col("time"), F.col("prev_time")) > max_gap_s, F.lit(True))
        | (F.col("on_ground") != F.col("prev_on_ground"))
    )
    marked = steps.select(
        "id", *LEG_ORDER,
        F.when(starts, F.struct(*[F.col(c) for c in LEG_ORDER])).alias("leg"),
        F.when(~starts, haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")).alias("step_km"),
    )
    legs = fill_forward(marked, "id", list(LEG_ORDER), "leg")
    return legs.groupBy("id", F.col("filled_leg").alias("leg")).agg(
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).cast("int").alias("points"),
        F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("distance_km"),
    ).select(
        "id", F.col("leg.time").alias("start_time"), "end_time", "points",
        F.col("leg.on_ground").alias("on_ground"), "distance_km",
    )


FLIGHT_LEGS_SQL = with_views(
    f"""
WITH p AS (SELECT DISTINCT id, time, latitude, longitude, altitude, on_ground FROM clean_flights
           WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
s AS (SELECT *, lag(time) OVER w AS prev_time, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon,
             lag(on_ground) OVER w AS prev_ground
      FROM p WINDOW w AS (PARTITION BY id ORDER BY time, latitude, longitude, altitude, on_ground)),
m AS (SELECT *, (prev_time IS NULL OR time - prev_time > 1800 OR on_ground <> prev_ground) AS start FROM s),
n AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY id ORDER BY time, latitude, longitude, altitude, on_ground
                                                  ROWS UNBOUNDED PRECEDING) AS leg FROM m)
SELECT id, min(time) AS start_time, max(time) AS end_time, CAST(count(*) AS INTEGER) AS points,
       arg_min(on_ground, (time, latitude, longitude, altitude, on_ground)) AS on_ground,
       coalesce(sum(CASE WHEN NOT start THEN {haversine_sql('prev_lat', 'prev_lon', 'latitude', 'longitude')} END), 0.0) AS distance_km
FROM n GROUP BY id, leg
""",
    "clean_flights",
)


_POINTS = """
SELECT DISTINCT id, time, latitude, longitude, altitude FROM clean_flights
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
"""
_LEGS = f"""
SELECT *, lag(time) OVER w AS prev_time, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude
FROM ({_POINTS}) WINDOW w AS (PARTITION BY id ORDER BY time, latitude, longitude, altitude)
"""

FLIGHT_TRACKS_SQL = with_views(
    f"""
SELECT id, list({{'time': time, 'latitude': latitude, 'longitude': longitude, 'altitude': altitude}}
                ORDER BY time, latitude, longitude, altitude) AS points, CAST(count(*) AS INTEGER) AS n_points
FROM ({_POINTS}) GROUP BY id
""",
    "clean_flights",
)

TRACK_DISTANCE_PER_FLIGHT_SQL = with_views(
    f"""
SELECT id, CAST(count(*) AS INTEGER) AS n_points,
       coalesce(sum({haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')}), 0.0) AS track_km
FROM ({_LEGS}) GROUP BY id
""",
    "clean_flights",
)

POSITION_JUMPS_SQL = with_views(
    f"""
SELECT id, from_time, to_time, distance_km, speed_kt FROM (
  SELECT id, prev_time AS from_time, time AS to_time,
         {haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS distance_km,
         {haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} / 1.852 / ((time - prev_time) / 3600.0) AS speed_kt
  FROM ({_LEGS}) WHERE prev_time IS NOT NULL AND prev_time <> time)
WHERE speed_kt > 1200
""",
    "clean_flights",
)

ZONE_TRANSITIONS_SQL = with_views(
    f"""
SELECT id, from_time, to_time, from_zone, to_zone FROM (
  SELECT id, lag(time) OVER w AS from_time, time AS to_time, lag(zone) OVER w AS from_zone, zone AS to_zone
  FROM (SELECT *, {zone_of('longitude', 'latitude')} AS zone FROM ({_POINTS}))
  WINDOW w AS (PARTITION BY id ORDER BY time, latitude, longitude, altitude))
WHERE from_zone IS NOT NULL AND from_zone <> to_zone
""",
    "clean_flights",
    "latest_zone_boxes",
)

HOLDING_PATTERN_CANDIDATES_SQL = with_views(
    """
SELECT id, CAST(count(*) AS INTEGER) AS points, CAST(coalesce(sum(turn), 0) AS BIGINT) AS total_turn_deg FROM (
  SELECT id, ((heading - lag(heading) OVER (PARTITION BY id ORDER BY time, heading) + 540) % 360 + 360) % 360 - 180 AS turn
  FROM (SELECT DISTINCT id, time, heading FROM clean_flights))
GROUP BY id HAVING abs(coalesce(sum(turn), 0)) >= 360
""",
    "clean_flights",
)
