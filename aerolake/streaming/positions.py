"""A current-position table keyed by flight id, maintained by upserts.

Merging keeps, per id, the report with the greatest (time, snapshot_id) and the
least time ever seen. Both are order-free and idempotent, so snapshots may arrive
late, twice or out of order and a replayed batch changes nothing.

A merge writes one row per flight it saw to a folder of its own, and reading reduces them
again. After some merges the table is written anew with one row per flight, and readers
start from there. A folder counts once it is entered in the table's log, so a merge or a
rewrite that stops halfway changes nothing and can simply be repeated. One job at a time
may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sinks.partitioned import ensure_table

POSITION_FIELDS = ("snapshot_id", "time", "latitude", "longitude", "altitude", "on_ground")

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("first_time", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.LongType()),
        T.StructField("on_ground", T.LongType()),
    ]
)

#: Merges after which the table is written anew.
REWRITE_AFTER = 50

_LOG_SCHEMA = T.StructType(
    [T.StructField("entry", T.LongType()), T.StructField("part", T.StringType()), T.StructField("rewritten", T.BooleanType())]
)


def reduce_positions(rows: DataFrame) -> DataFrame:
    """One row per id from rows shaped like the table (or clean reports, whose
    first_time is their time)."""
    if "first_time" not in rows.columns:
        rows = rows.withColumn("first_time", F.col("time"))
    # Greatest (time, snapshot_id); the remaining fields only break exact ties, so the
    # result is the same whatever order snapshots are merged in.
    best = F.max_by(F.struct(*POSITION_FIELDS), F.struct("time", "snapshot_id", "latitude", "longitude", "altitude", "on_ground"))
    return rows.groupBy("id").agg(best.alias("p"), F.min("first_time").alias("first_time")).select(
        "id", "p.snapshot_id", "p.time", "first_time", "p.latitude", "p.longitude", "p.altitude", "p.on_ground"
    )


def _parts(spark: SparkSession, table_dir: str) -> tuple[int, list[str]]:
    """The last entry of the log, and the folders written since the table was last rewritten."""
    ensure_table(spark, f"{table_dir}/log", _LOG_SCHEMA)
    log = spark.read.schema(_LOG_SCHEMA).parquet(f"{table_dir}/log")
    start = log.where("rewritten").agg(F.max("entry")).first()[0] or 0
    live = log.where(F.col("entry") >= start).orderBy("entry").collect()
    return (live[-1]["entry"] if live else 0), [row["part"] for row in live]


def _enter(rows: DataFrame, table_dir: str, last: int, rewritten: bool) -> None:
    spark, part = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(f"{table_dir}/{part}")
    entry = spark.createDataFrame([(last + 1, part, rewritten)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/log")


def read_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest position of each flight merged so far (empty if there is none)."""
    _, parts = _parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], POSITION_SCHEMA)
    return reduce_positions(spark.read.schema(POSITION_SCHEMA).parquet(*[f"{table_dir}/{part}" for part in parts]))


def upsert_positions(spark: SparkSession, updates: DataFrame, table_dir: str, rewrite_after: int = REWRITE_AFTER) -> None:
    """Merge clean reports (or position rows) into the table at ``table_dir``."""
    last, parts = _parts(spark, table_dir)
    _enter(reduce_positions(updates), table_dir, last, False)
    if len(parts) >= rewrite_after:
        rewrite_positions(spark, table_dir)


def rewrite_positions(spark: SparkSession, table_dir: str) -> None:
    """Write the table anew with one row per flight. Folders from before are not read again."""
    last, _ = _parts(spark, table_dir)
    _enter(read_positions(spark, table_dir), table_dir, last, True)
