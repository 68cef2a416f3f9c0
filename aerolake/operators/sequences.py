"""The previous row of the same key, without putting a whole key in one task.

Rows are range-partitioned on (key, order...), so a key with a huge number of rows
spans many tasks. Within each (partition, key) slice the previous row comes from
``lag``; the first row of a partition may continue a key from an earlier partition,
and its predecessor is the last row of the nearest non-empty earlier partition.
Those boundary rows are one per partition, so the table that patches them in is
bounded by the partition count and broadcast.

The range-partitioned rows are checkpointed once (to the shared checkpoint folder):
range boundaries come from a sample, and a sample of rows that arrive in shuffle
order could differ between two evaluations, so every reader must see one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.session import shared_dir


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``c`` in ``carry``: the value in the row
    that precedes it among rows with the same ``key``, ordered by ``order`` (null for
    a key's first row). Rows should be distinct on (key, *order)."""
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [key, *order]
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()).checkpoint()

    w = Window.partitionBy("_part", key).orderBy(*order)
    local = ranged.select(
        "*", F.row_number().over(w).alias("_pos"), *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry]
    )

    carried = [F.col(c).alias(f"_v_{c}") for c in carry]
    ends = ranged.groupBy("_part").agg(
        F.min(F.struct(*sort_cols)).alias("_first"), F.max(F.struct(*sort_cols, *carried)).alias("_last")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    linked = ends.select("_part", "_first", F.max("_last").over(earlier).alias("_before"))
    patch = linked.where(F.col("_before").isNotNull() & (F.col("_before")[key] == F.col("_first")[key])).select(
        "_part", F.col("_first")[key].alias(key), *[F.col("_before")[f"_v_{c}"].alias(f"_patch_{c}") for c in carry]
    )
    joined = local.join(F.broadcast(patch), ["_part", key], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_pos") == 1, F.col(f"_patch_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )


def fill_forward(df: DataFrame, key: str, order: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``filled_<value>``: the last non-null ``value`` among rows with the
    same ``key`` at or before each row in ``order``. Split like :func:`with_previous`:
    a window fills within each (range partition, key) slice, and the first key of a
    partition takes the last non-null value of that key from earlier partitions. A key
    that goes on in a later partition is the last one of those before, so one value per
    partition is carried along, however many of them a key fills."""
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [key, *order]
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()).checkpoint()

    upto = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", F.last(value, ignorenulls=True).over(upto).alias("_local"))

    ends = ranged.groupBy("_part").agg(
        F.min(F.struct(*sort_cols))[key].alias("_first_key"), F.max(F.struct(*sort_cols))[key].alias("_last_key")
    )
    valued = ranged.where(F.col(value).isNotNull()).groupBy("_part", key).agg(F.max_by(value, F.struct(*order)).alias("_value"))
    last = valued.select(F.col("_part").alias("_of"), F.struct(F.col(key).alias("key"), F.col("_value").alias("value")).alias("_tail"))
    tails = F.broadcast(ends).join(last, (F.col("_of") == F.col("_part")) & (F.col("_tail.key") == F.col("_last_key")), "left")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        tails.select("_part", "_first_key", F.last("_tail", ignorenulls=True).over(earlier).alias("_before"))
        .where(F.col("_before.key") == F.col("_first_key"))
        .select("_part", F.col("_first_key").alias(key), F.col("_before.value").alias("_carry"))
    )
    joined = local.join(F.broadcast(carried), ["_part", key], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_local"), F.col("_carry")).alias(f"filled_{value}"))
