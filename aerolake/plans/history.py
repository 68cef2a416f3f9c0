"""Indicators over the whole history of clean rows: airports, routes, fleets and
flights across snapshots.

Distinct counts are planned by Spark as a two-step aggregation (first on the group
and the counted value, then on the group), so a hot airport or airline is spread
over many tasks by the counted value before its final, small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.operators.cleaning import airborne
from aerolake.operators.relational import top_one_per_group, top_rows
from aerolake.operators.zoning import assign_zone
from aerolake.sources.manifests import snapshot_runs, utc_wall_clock
from aerolake.sql import with_views, zone_of


def busiest_airports(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport code seen in clean rows: distinct departing and arriving flights,
    and whether the code is a known airport."""
    dep = clean.groupBy(F.col("origin_airport_iata").alias("iata")).agg(F.count_distinct("id").alias("departures"))
    arr = clean.groupBy(F.col("destination_airport_iata").alias("iata")).agg(F.count_distinct("id").alias("arrivals"))
    known = airports.select("iata", F.lit(True).alias("known"))
    zero = F.lit(0).cast("bigint")
    return (
        dep.join(arr, "iata", "full_outer")
        .join(known, "iata", "left")
        .select(
            "iata",
            F.coalesce("departures", zero).alias("departures"),
            F.coalesce("arrivals", zero).alias("arrivals"),
            F.coalesce("known", F.lit(False)).alias("known"),
        )
    )


def route_flights(clean: DataFrame) -> DataFrame:
    """Distinct flights per exact (origin, destination) pair."""
    return clean.groupBy(
        F.col("origin_airport_iata").alias("origin"), F.col("destination_airport_iata").alias("destination")
    ).agg(F.count_distinct("id").alias("flights"))


def top_routes(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pairs flown by the most distinct flights, ranked 1..n (ties by codes)."""
    order = [F.col("flights").desc(), F.col("origin"), F.col("destination")]
    top = top_rows(route_flights(clean), order, n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def route_airline_competition(clean: DataFrame) -> DataFrame:
    """Per pair: distinct airlines and flights, and the airline with most flights."""
    pair = [F.col("origin_airport_iata").alias("origin"), F.col("destination_airport_iata").alias("destination")]
    per_airline = clean.groupBy(*pair, "airline_icao").agg(F.count_distinct("id").alias("n"))
    top = top_one_per_group(
        per_airline, ["origin", "destination"], [-F.col("n"), F.col("airline_icao")], ["airline_icao"]
    ).withColumnRenamed("airline_icao", "top_airline")
    airlines = per_airline.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("airlines"))
    return (
        route_flights(clean)
        .join(airlines, ["origin", "destination"])
        .join(top, ["origin", "destination"])
        .select("origin", "destination", "airlines", "flights", "top_airline")
    )


def distinct_aircraft_per_airline(clean: DataFrame) -> DataFrame:
    """Exact distinct registrations, transponders and flights per airline."""
    return clean.groupBy("airline_icao").agg(
        F.count_distinct("registration").alias("registrations"),
        F.count_distinct("icao_24bit").alias("transponders"),
        F.count_distinct("id").alias("flights"),
    )


def fleet_utilization(clean: DataFrame) -> DataFrame:
    """Per registration: snapshots seen, snapshots seen airborne, share, flights."""
    in_air = F.when(F.col("on_ground") == 0, F.col("snapshot_id"))
    return (
        clean.groupBy("registration")
        .agg(
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.count_distinct(in_air).alias("airborne_snapshots"),
            F.count_distinct("id").alias("flights"),
        )
        .select(
            "registration", "snapshots", "airborne_snapshots",
            (F.col("airborne_snapshots") / F.col("snapshots")).alias("airborne_share"), "flights",
        )
    )


def flight_observed_span(clean: DataFrame) -> DataFrame:
    """Per flight id: first and last report time, span, snapshots, airborne snapshots.

    Reports are first reduced to one row per flight and snapshot. Counting distinct snapshots
    directly would copy every report for each count."""
    seen = clean.groupBy("id", "snapshot_id").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.max(F.col("on_ground") == 0).alias("in_air")
    )
    return seen.groupBy("id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.try_subtract(F.max("last_time"), F.min("first_time")).alias("span_s"),
        F.count("snapshot_id").alias("snapshots"),
        F.count_if("in_air").alias("airborne_snapshots"),
    )


POSITION_COLUMNS = ("snapshot_id", "time", "latitude", "longitude", "altitude", "ground_speed", "heading", "on_ground")


def latest_position_per_flight(clean: DataFrame) -> DataFrame:
    """Per flight id, its report with the greatest time (ties: greatest snapshot, then
    the remaining fields, so the choice among tied reports is deterministic)."""
    order = F.struct("time", "snapshot_id", *[c for c in POSITION_COLUMNS if c not in ("time", "snapshot_id")])
    latest = F.max_by(F.struct(*POSITION_COLUMNS), order)
    return clean.groupBy("id").agg(latest.alias("p")).select("id", *[F.col(f"p.{c}").alias(c) for c in POSITION_COLUMNS])


def dedupe_flight_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct delivered row (nulls and NaN compare equal) with copies."""
    return reports.groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("copies"))


def _with_taken(clean: DataFrame, manifests: DataFrame) -> DataFrame:
    taken = snapshot_runs(manifests).select("snapshot_id", "taken_ts")
    return clean.join(taken, "snapshot_id")


def daily_airline_activity(clean: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per UTC day of the snapshot and airline: distinct airborne flights, reports."""
    rows = _with_taken(airborne(clean), manifests).withColumn("day", F.to_date(utc_wall_clock(F.col("taken_ts"))))
    return rows.groupBy("day", "airline_icao").agg(
        F.count_distinct("id").alias("flights"), F.count(F.lit(1)).alias("reports")
    )


def airline_activity_moving_average(clean: DataFrame, manifests: DataFrame, days: int = 7) -> DataFrame:
    """Per airline and active day, the trailing ``days``-day mean of daily distinct
    airborne flights (missing days count as 0). The window runs over daily counts."""
    daily = daily_airline_activity(clean, manifests)
    day_no = F.unix_date("day")
    w = Window.partitionBy("airline_icao").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "airline_icao", "day", "flights", (F.sum("flights").over(w) / F.lit(float(days))).alias("avg_7d")
    )


def hour_start(ts) -> F.Column:
    """Start of the UTC hour of an instant, computed on epoch seconds."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_zone_traffic(clean: DataFrame, manifests: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per UTC hour of the snapshot and geographic zone: distinct airborne flights
    and snapshots."""
    rows = _with_taken(airborne(clean).select("snapshot_id", "id", "latitude", "longitude"), manifests)
    zoned = assign_zone(rows, boxes, axes="geographic").withColumn("hour_start", hour_start(F.col("taken_ts")))
    return zoned.groupBy("hour_start", "continent").agg(
        F.count_distinct("id").alias("flights"), F.count_distinct("snapshot_id").alias("snapshots")
    )


def snapshot_flight_churn(raw: DataFrame, manifests: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Between a snapshot and its predecessor in the same feed (at most ``max_gap_s``
    earlier): ids that appeared, disappeared and stayed.

    Each snapshot's distinct ids are tagged once for itself and once for its
    successor, then grouped by (snapshot, id): two shuffles of distinct ids and no
    pairwise comparison."""
    runs = snapshot_runs(manifests).select("snapshot_id", "feed", "taken_ts")
    by_feed = Window.partitionBy("feed").orderBy("taken_ts", "snapshot_id")
    ordered = runs.select(
        "snapshot_id",
        F.lag("snapshot_id").over(by_feed).alias("previous_snapshot_id"),
        (F.unix_micros("taken_ts") - F.lag(F.unix_micros("taken_ts")).over(by_feed)).alias("gap_us"),
    )
    pairs = ordered.where(F.col("previous_snapshot_id").isNotNull() & (F.col("gap_us") <= max_gap_s * 1_000_000))
    ids = (
        raw.where(F.col("id").isNotNull() & ~F.col("id").isin("N/A", "NaN", ""))
        .select("snapshot_id", "id")
        .distinct()
    )
    current = ids.join(pairs.select("snapshot_id"), "snapshot_id").select(
        "snapshot_id", "id", F.lit(1).alias("cur"), F.lit(0).alias("prev")
    )
    previous = ids.join(
        pairs.select(F.col("previous_snapshot_id").alias("_prev"), "snapshot_id"),
        ids["snapshot_id"] == F.col("_prev"),
    ).select(pairs["snapshot_id"], "id", F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    flags = current.unionByName(previous).groupBy("snapshot_id", "id").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )
    counts = flags.groupBy("snapshot_id").agg(
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 0)).alias("appeared"),
        F.count_if((F.col("cur") == 0) & (F.col("prev") == 1)).alias("disappeared"),
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 1)).alias("stayed"),
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        "previous_snapshot_id",
        *[F.coalesce(c, zero).alias(c) for c in ("appeared", "disappeared", "stayed")],
    )


_RUNS = "SELECT snapshot_id, arg_min(taken_ts, (landed_ts, taken_ts)) AS taken_ts, " \
    "arg_min(feed, (landed_ts, taken_ts)) AS feed FROM snapshot_manifests GROUP BY 1"

BUSIEST_AIRPORTS_SQL = with_views(
    """
WITH d AS (SELECT origin_airport_iata AS iata, count(DISTINCT id) AS departures FROM clean_flights GROUP BY 1),
a AS (SELECT destination_airport_iata AS iata, count(DISTINCT id) AS arrivals FROM clean_flights GROUP BY 1)
SELECT coalesce(d.iata, a.iata) AS iata, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(d.iata, a.iata) IN (SELECT iata FROM airports) AS known
FROM d FULL OUTER JOIN a ON d.iata = a.iata
""",
    "clean_flights",
)

TOP_ROUTES_SQL = with_views(
    """
SELECT origin, destination, flights, CAST(row_number() OVER (ORDER BY flights DESC, origin, destination) AS INTEGER) AS rank
FROM (SELECT origin_airport_iata AS origin, destination_airport_iata AS destination, count(DISTINCT id) AS flights
      FROM clean_flights GROUP BY 1, 2)
ORDER BY flights DESC, origin, destination LIMIT 20
""",
    "clean_flights",
)

ROUTE_AIRLINE_COMPETITION_SQL = with_views(
    """
WITH p AS (SELECT origin_airport_iata AS origin, destination_airport_iata AS destination, airline_icao,
                  count(DISTINCT id) AS n FROM clean_flights GROUP BY 1, 2, 3),
f AS (SELECT origin_airport_iata AS origin, destination_airport_iata AS destination, count(DISTINCT id) AS flights
      FROM clean_flights GROUP BY 1, 2)
SELECT origin, destination, count(*) AS airlines, any_value(flights) AS flights,
       arg_min(airline_icao, (-n, airline_icao)) AS top_airline
FROM p JOIN f USING (origin, destination) GROUP BY 1, 2
""",
    "clean_flights",
)

DISTINCT_AIRCRAFT_PER_AIRLINE_SQL = with_views(
    "SELECT airline_icao, count(DISTINCT registration) AS registrations, count(DISTINCT icao_24bit) AS transponders, "
    "count(DISTINCT id) AS flights FROM clean_flights GROUP BY 1",
    "clean_flights",
)

FLEET_UTILIZATION_SQL = with_views(
    """
SELECT registration, count(DISTINCT snapshot_id) AS snapshots,
       count(DISTINCT snapshot_id) FILTER (on_ground = 0) AS airborne_snapshots,
       count(DISTINCT snapshot_id) FILTER (on_ground = 0) / count(DISTINCT snapshot_id) AS airborne_share,
       count(DISTINCT id) AS flights
FROM clean_flights GROUP BY 1
""",
    "clean_flights",
)

FLIGHT_OBSERVED_SPAN_SQL = with_views(
    """
SELECT id, min(time) AS first_time, max(time) AS last_time, max(time) - min(time) AS span_s,
       count(DISTINCT snapshot_id) AS snapshots, count(DISTINCT snapshot_id) FILTER (on_ground = 0) AS airborne_snapshots
FROM clean_flights GROUP BY 1
""",
    "clean_flights",
)

LATEST_POSITION_PER_FLIGHT_SQL = with_views(
    "SELECT id, arg_max(snapshot_id, (time, snapshot_id)) AS snapshot_id, max(time) AS time FROM clean_flights GROUP BY 1",
    "clean_flights",
)

DEDUPE_FLIGHT_REPORTS_SQL = "SELECT *, count(*) AS copies FROM flight_reports GROUP BY ALL"

DAILY_AIRLINE_ACTIVITY_SQL = with_views(
    f"""
SELECT CAST(timezone('UTC', taken_ts) AS DATE) AS day, airline_icao, count(DISTINCT id) AS flights, count(*) AS reports
FROM clean_flights JOIN ({_RUNS}) USING (snapshot_id) WHERE on_ground = 0 GROUP BY 1, 2
""",
    "clean_flights",
)

AIRLINE_ACTIVITY_MOVING_AVERAGE_SQL = with_views(
    f"""
WITH d AS (SELECT CAST(timezone('UTC', taken_ts) AS DATE) AS day, airline_icao, count(DISTINCT id) AS flights
           FROM clean_flights JOIN ({_RUNS}) USING (snapshot_id) WHERE on_ground = 0 GROUP BY 1, 2)
SELECT a.airline_icao, a.day, a.flights, sum(b.flights) / 7.0 AS avg_7d
FROM d a JOIN d b ON a.airline_icao = b.airline_icao AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2, 3
""",
    "clean_flights",
)

HOURLY_ZONE_TRAFFIC_SQL = with_views(
    f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', taken_ts))) AS hour_start, continent, count(DISTINCT id) AS flights,
       count(DISTINCT snapshot_id) AS snapshots
FROM (SELECT snapshot_id, id, taken_ts, {zone_of('longitude', 'latitude')} AS continent
      FROM clean_flights JOIN ({_RUNS}) USING (snapshot_id) WHERE on_ground = 0)
GROUP BY 1, 2
""",
    "clean_flights",
    "latest_zone_boxes",
)

SNAPSHOT_FLIGHT_CHURN_SQL = with_views(
    f"""
WITH runs AS ({_RUNS}),
o AS (SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY feed ORDER BY taken_ts, snapshot_id) AS prev,
             epoch_us(taken_ts) - lag(epoch_us(taken_ts)) OVER (PARTITION BY feed ORDER BY taken_ts, snapshot_id) AS gap
      FROM runs),
p AS (SELECT snapshot_id, prev FROM o WHERE prev IS NOT NULL AND gap <= 300000000),
ids AS (SELECT DISTINCT snapshot_id, id FROM raw_flights WHERE id IS NOT NULL AND id NOT IN ('N/A', 'NaN', ''))
SELECT p.snapshot_id, p.prev AS previous_snapshot_id,
       (SELECT count(*) FROM ids c WHERE c.snapshot_id = p.snapshot_id
          AND c.id NOT IN (SELECT id FROM ids q WHERE q.snapshot_id = p.prev)) AS appeared,
       (SELECT count(*) FROM ids q WHERE q.snapshot_id = p.prev
          AND q.id NOT IN (SELECT id FROM ids c WHERE c.snapshot_id = p.snapshot_id)) AS disappeared,
       (SELECT count(*) FROM ids c WHERE c.snapshot_id = p.snapshot_id
          AND c.id IN (SELECT id FROM ids q WHERE q.snapshot_id = p.prev)) AS stayed
FROM p
""",
    "raw_flights",
)
