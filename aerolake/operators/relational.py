"""Grouping and ranking helpers shared by the indicators.

Top-1 per group is an aggregate (``min_by`` over a sort key), so it runs as a
partial/final hash aggregation and a hot group is pre-aggregated on the map side.
Top-n per group filters on ``row_number``; Spark plans that as a partial
``WindowGroupLimit`` before the shuffle, so only n rows per group and task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def count_by(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per group (non-null ``id`` when present, as the project counts flights)."""
    counted = F.count("id") if "id" in df.columns else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(out))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def keep_max(df: DataFrame, value: str, partition: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``value`` equals the greatest in its partition (ties all kept)."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_one_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The first row of each group under ``order`` (ascending struct order), as one
    aggregate. Use negated numbers for descending keys."""
    best = F.min_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows per group in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def top_rows(df: DataFrame, order: Sequence[Column], n: int | None = 1) -> DataFrame:
    """Global order, then the first ``n`` rows (a TakeOrderedAndProject), or just the sort."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)
