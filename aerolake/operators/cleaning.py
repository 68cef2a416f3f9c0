"""Cleaning of raw flight rows.

The service marks missing strings with sentinels ('N/A', 'NaN', '' as whole,
case-sensitive values). Cleaning turns them into nulls and then drops any row with a
null or NaN in one of the 18 service fields. A kept row therefore never held a
sentinel, so :func:`clean_flights` expresses both steps as one filter over unchanged
values; Catalyst pushes its null and IN predicates into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.schema import DOUBLE_FIELDS, FLIGHT_SCHEMA, SENTINELS, SERVICE_FIELDS, STRING_FIELDS


def is_sentinel(c: Column) -> Column:
    return c.isin(*SENTINELS)


def nullify_sentinels(df: DataFrame, fields: Iterable[str] = STRING_FIELDS, sentinels=SENTINELS) -> DataFrame:
    """Set the sentinel strings to null in the given string columns."""
    fields = set(fields)
    return df.select(
        *[
            F.when(~F.col(c).isin(*sentinels), F.col(c)).alias(c) if c in fields else F.col(c)
            for c in df.columns
        ]
    )


def present(name: str) -> Column:
    """Neither null nor NaN (NaN only matters for floating-point fields)."""
    c = F.col(name)
    if name in DOUBLE_FIELDS:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``subset`` (default: the service fields)."""
    cond = F.lit(True)
    for name in subset or SERVICE_FIELDS:
        cond = cond & present(name)
    return df.where(cond)


def complete_row() -> Column:
    """True for a row that survives sentinel replacement followed by drop_incomplete."""
    cond = F.lit(True)
    for name in SERVICE_FIELDS:
        cond = cond & present(name)
        if name in STRING_FIELDS:
            cond = cond & ~is_sentinel(F.col(name))
    return cond


def clean_flights(df: DataFrame) -> DataFrame:
    """Rows with every service field filled; values unchanged, repeats kept.
    Equal to ``drop_incomplete(nullify_sentinels(df))`` and idempotent."""
    return df.where(complete_row())


def airborne(df: DataFrame) -> DataFrame:
    return df.where(F.col("on_ground") == 0)


def grounded(df: DataFrame) -> DataFrame:
    return df.where(F.col("on_ground") == 1)


def project_flights(df: DataFrame) -> DataFrame:
    """Exactly the 18 service fields, in order, each cast to its type with
    ``try_cast`` (a value that does not convert becomes null). Extra columns of a
    wider record are dropped; ``snapshot_id`` is kept when present."""
    keep = ["snapshot_id"] if "snapshot_id" in df.columns else []
    present_cols = set(df.columns)
    return df.select(
        *keep,
        *[
            (F.col(f).try_cast(FLIGHT_SCHEMA[f].dataType) if f in present_cols else F.lit(None).cast(FLIGHT_SCHEMA[f].dataType)).alias(f)
            for f in SERVICE_FIELDS
        ],
    )
