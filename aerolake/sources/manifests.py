"""Snapshot manifests: one canonical row per snapshot and its run partition values.

A snapshot may be delivered more than once. Its canonical delivery is the one that
landed first (ties: earlier taken_ts); its taken_ts fixes the run stamp, so every
redelivery and every replay writes to the same run folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def utc_wall_clock(ts: Column) -> Column:
    """An instant as a zone-free UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def partition_values(ts: Column) -> list[Column]:
    """tech_year 'yyyy', tech_month 'yyyy-MM', tech_day 'yyyy-MM-dd' and the 17-digit
    run stamp 'yyyyMMddHHmmssSSS' (milliseconds truncated) of an instant, in UTC."""
    utc = utc_wall_clock(ts)
    return [
        F.date_format(utc, "yyyy").alias("tech_year"),
        F.date_format(utc, "yyyy-MM").alias("tech_month"),
        F.date_format(utc, "yyyy-MM-dd").alias("tech_day"),
        F.date_format(utc, "yyyyMMddHHmmssSSS").alias("run"),
    ]


def snapshot_runs(manifests: DataFrame) -> DataFrame:
    """One row per distinct snapshot: feed, format, taken_ts, first landing, number of
    deliveries and the partition values of its run.

    The input has one row per delivery, so this is small (it grows with the number of
    snapshots, not with flight rows)."""
    first = F.min_by(
        F.struct("taken_ts", "feed", "format", "path"), F.struct("landed_ts", "taken_ts")
    )
    canonical = manifests.groupBy("snapshot_id").agg(
        first.alias("d"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return canonical.select(
        "snapshot_id",
        F.col("d.feed").alias("feed"),
        F.col("d.format").alias("format"),
        F.col("d.taken_ts").alias("taken_ts"),
        F.col("d.path").alias("path"),
        "first_landed_ts",
        "deliveries",
        *partition_values(F.col("d.taken_ts")),
    )


def late_snapshot_report(manifests: DataFrame, late_after_s: int = 900) -> DataFrame:
    """Deliveries that landed more than ``late_after_s`` seconds after they were taken,
    or after a later-taken snapshot of the same feed had already landed.

    The window runs over manifests (one row per delivery), partitioned by feed."""
    landed_us = F.unix_micros("landed_ts")
    earlier_landings = Window.partitionBy("feed").orderBy(landed_us).rangeBetween(Window.unboundedPreceding, -1)
    delay_us = F.unix_micros("landed_ts") - F.unix_micros("taken_ts")
    out = manifests.select(
        "snapshot_id",
        "feed",
        "taken_ts",
        "landed_ts",
        (delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_s"),
        F.max("taken_ts").over(earlier_landings).alias("_latest_before"),
    )
    return (
        out.withColumn("late", F.col("delay_s") > late_after_s)
        .withColumn("out_of_order", F.coalesce(F.col("_latest_before") > F.col("taken_ts"), F.lit(False)))
        .where(F.col("late") | F.col("out_of_order"))
        .drop("_latest_before")
    )


def duplicate_delivery_report(manifests: DataFrame) -> DataFrame:
    """Snapshots delivered more than once, with first and last landing."""
    return (
        manifests.groupBy("snapshot_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_ts").alias("first_landed_ts"),
            F.max("landed_ts").alias("last_landed_ts"),
            (F.count_distinct("path") == 1).alias("same_path"),
        )
        .where(F.col("deliveries") > 1)
    )


def missed_poll_report(manifests: DataFrame, interval_s: int = 120) -> DataFrame:
    """Stretches in which a feed missed polls: pairs of neighbouring snapshots of one feed
    that lie at least one whole poll too far apart. A snapshot counts by its first-landed
    delivery, so late and repeated deliveries change nothing."""
    first = manifests.groupBy("snapshot_id").agg(F.min_by(F.struct("feed", "taken_ts"), F.struct("landed_ts", "taken_ts", "feed")).alias("m"))
    order = Window.partitionBy("feed").orderBy("gap_end", "snapshot_id")
    pairs = first.select(F.col("m.feed").alias("feed"), "snapshot_id", F.col("m.taken_ts").alias("gap_end")).withColumns({
        "previous_snapshot_id": F.lag("snapshot_id").over(order), "gap_start": F.lag("gap_end").over(order),
    })
    between = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    missed = F.floor(between / (interval_s * 1_000_000) + 0.5).cast("bigint") - 1
    return pairs.select("feed", "previous_snapshot_id", "snapshot_id", "gap_start", "gap_end", missed.alias("missed_polls")).where("missed_polls >= 1")


def feed_latency_percentiles(manifests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed and UTC day of landing: deliveries, and the estimated 50th, 90th and
    99th percentile and the maximum of the landing delay in whole seconds (a value
    present in the group, rank error at most n / ``accuracy``)."""
    delay = ((F.unix_micros("landed_ts") - F.unix_micros("taken_ts")) / F.lit(1_000_000)).cast("bigint")
    rows = manifests.select("feed", F.to_date(utc_wall_clock(F.col("landed_ts"))).alias("day"), delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("deliveries"), q.alias("q"), F.max("delay_s").alias("max_delay_s")
    ).select(
        "feed", "day", "deliveries",
        F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p90_delay_s"), F.col("q")[2].alias("p99_delay_s"),
        "max_delay_s",
    )


# Reference SQL (DuckDB) for the manifest queries; dates are taken in UTC whatever the session zone.
_CANONICAL = (
    "SELECT snapshot_id, timezone('UTC', arg_min(taken_ts, (landed_ts, taken_ts))) AS t FROM snapshot_manifests GROUP BY 1"
)

WRITE_DATED_PARTITIONS_SQL = f"""
SELECT snapshot_id, strftime(t, '%Y') AS tech_year, strftime(t, '%Y-%m') AS tech_month,
       strftime(t, '%Y-%m-%d') AS tech_day, strftime(t, '%Y%m%d%H%M%S') || lpad(CAST(millisecond(t) % 1000 AS VARCHAR), 3, '0') AS run
FROM ({_CANONICAL})
"""

MISSED_POLL_REPORT_SQL = """
WITH first AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, feed, taken_ts FROM snapshot_manifests ORDER BY snapshot_id, landed_ts, taken_ts, feed),
pairs AS (
  SELECT feed, lag(snapshot_id) OVER w AS previous_snapshot_id, snapshot_id, lag(taken_ts) OVER w AS gap_start, taken_ts AS gap_end
  FROM first WINDOW w AS (PARTITION BY feed ORDER BY taken_ts, snapshot_id))
SELECT *, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 120e6 + 0.5) AS BIGINT) - 1 AS missed_polls
FROM pairs WHERE floor((epoch_us(gap_end) - epoch_us(gap_start)) / 120e6 + 0.5) - 1 >= 1
"""

LATE_SNAPSHOT_REPORT_SQL = """
SELECT * FROM (
  SELECT m.snapshot_id, m.feed, m.taken_ts, m.landed_ts,
         CAST(trunc((epoch_us(m.landed_ts) - epoch_us(m.taken_ts)) / 1000000) AS BIGINT) AS delay_s,
         (epoch_us(m.landed_ts) - epoch_us(m.taken_ts)) / 1000000 > 900 AS late,
         EXISTS (SELECT 1 FROM snapshot_manifests e WHERE e.feed = m.feed AND e.landed_ts < m.landed_ts
                 AND e.taken_ts > m.taken_ts) AS out_of_order
  FROM snapshot_manifests m)
WHERE late OR out_of_order
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT snapshot_id, count(*) AS deliveries, min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts,
       count(DISTINCT path) = 1 AS same_path
FROM snapshot_manifests GROUP BY 1 HAVING count(*) > 1
"""
