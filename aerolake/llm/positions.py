"""Numbering the rows of each group in order, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.storage import stored

#: Spark's row ids hold the partition above this many bits and the row in it below.
_ROW_BITS = 33


def numbered(df: DataFrame, group: str, order: Sequence[str], purpose: str) -> DataFrame:
    """``df`` plus ``position``: how many rows of the same ``group`` come before each row.

    Rows are sorted across partitions, so that a group with very many of them is spread
    over many tasks. A group that goes on in a later partition continues there from the
    sum of its rows in the partitions before. Nulls come first and form a group of their
    own; rows that are equal in ``order`` may take each other's place."""
    keys = [group, *order]
    ranged = stored(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()), purpose
    ).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    before = Window.partitionBy("_group").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    continued = stored(
        ranged.groupBy(F.col("_part").alias("_from"), F.col(group).alias("_group")).agg(F.count("*").alias("_n"))
        .select("_from", "_group", F.sum("_n").over(before).alias("_before")).where("_before > 0"),
        f"{purpose}-bases",
    )
    within = F.row_number().over(Window.partitionBy("_part", group).orderBy("_row")) - 1
    placed = ranged.withColumn("_within", within)
    same = (placed["_part"] == continued["_from"]) & placed[group].eqNullSafe(continued["_group"])
    position = F.col("_within") + F.coalesce("_before", F.lit(0))
    return placed.join(continued, same, "left").select(*df.columns, position.cast("long").alias("position"))
