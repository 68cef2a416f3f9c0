"""Alerts on snapshots that were announced but whose rows do not arrive in time.

Two streams meet here: deliveries as their manifests land, and arrivals of rows. Spark
keeps both in its state store and joins them by snapshot. An outer join puts a delivery
out alone once the watermark shows that no arrival within the time allowed can follow,
and forgets it then, so state holds the last minutes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.streaming.sources import manifest_stream, start

#: How long after its manifest a snapshot's rows may arrive.
ALLOWED_S = 600

ARRIVAL_SCHEMA = "snapshot_id bigint, arrived_ts timestamp"
OVERDUE_SCHEMA = "snapshot_id bigint, feed string, taken_ts timestamp, landed_ts timestamp, due_ts timestamp"


def overdue_snapshots(deliveries: DataFrame, arrivals: DataFrame, allowed_s: int = ALLOWED_S, disorder_s: int = 60) -> DataFrame:
    """Deliveries without an arrival from their landing until ``allowed_s`` seconds later.

    Rows that came before the manifest count as well, up to the same time. Both inputs may
    be out of order by ``disorder_s`` seconds. An alert follows once both streams have moved
    on beyond the time it was due; later arrivals do not take it back."""
    allowed = F.expr(f"INTERVAL {allowed_s} SECONDS")
    left = deliveries.select("snapshot_id", "feed", "taken_ts", "landed_ts").withWatermark("landed_ts", f"{disorder_s} seconds")
    right = arrivals.select(F.col("snapshot_id").alias("arrived"), "arrived_ts").withWatermark("arrived_ts", f"{disorder_s} seconds")
    in_time = (
        (F.col("snapshot_id") == F.col("arrived"))
        & (F.col("arrived_ts") >= F.col("landed_ts") - allowed)
        & (F.col("arrived_ts") <= F.col("landed_ts") + allowed)
    )
    return left.join(right, in_time, "left_outer").where(F.col("arrived").isNull()).select(
        "snapshot_id", "feed", "taken_ts", "landed_ts", (F.col("landed_ts") + allowed).alias("due_ts")
    )


def start_overdue_stream(
    spark: SparkSession, manifest_dir: str, arrival_dir: str, output_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    allowed_s: int = ALLOWED_S,
):
    """Append alerts to ``output_dir``; each is written once, also after a stop."""
    arrivals = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(arrival_dir)
    alerts = overdue_snapshots(manifest_stream(spark, manifest_dir), arrivals, allowed_s)
    return start(alerts.writeStream.format("parquet").outputMode("append").option("path", output_dir), checkpoint_dir, trigger)


def read_overdue(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(OVERDUE_SCHEMA).parquet(output_dir)
