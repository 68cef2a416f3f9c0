"""Dated run partitions: ``<root>/<dataset>/tech_year=../tech_month=../tech_day=../run=..``.

Snapshots taken in the same millisecond share a run, so each has a ``snapshot_id=..``
folder of its own in it. Writes use dynamic partition overwrite: a job replaces exactly
the snapshots it writes and leaves all others untouched. A snapshot with no rows is
written as an empty, typed dataset, which also clears an earlier attempt.

Parquet is the default format. CSV is available for consumers that need text; it
is written and read with options that keep blanks, empty strings, nulls and NaN
exact (no trimming, an explicit null marker, multi-line records). A text that reads like
the null marker gets one more backslash in front, which reading takes off again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.schema import PARTITION_COLUMNS, PARTITION_SCHEMA
from aerolake.sources.manifests import partition_values

CSV_OPTIONS = {
    "header": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def dataset_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}"


def run_path(root: str, dataset: str, tech_year: str, tech_month: str, tech_day: str, run: str) -> str:
    return (
        f"{dataset_path(root, dataset)}/tech_year={tech_year}/tech_month={tech_month}"
        f"/tech_day={tech_day}/run={run}"
    )


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(name)).alias(name) if kind == "string" else name for name, kind in df.dtypes])


def as_csv(df: DataFrame) -> DataFrame:
    """Texts as they are written to CSV."""
    return _texts(df, lambda text: F.when(text.startswith("\\") & text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text))


def from_csv(df: DataFrame) -> DataFrame:
    """Texts as they were before :func:`as_csv`."""
    marked = r"\A\\{2,}N\z"
    return _texts(df, lambda text: F.when(text.startswith("\\\\") & text.rlike(marked), F.substring(text, F.lit(2), F.length(text))).otherwise(text))


def _writer(df: DataFrame, fmt: str):
    return as_csv(df).write.format(fmt).options(**CSV_OPTIONS) if fmt == "csv" else df.write.format(fmt)


def write_runs(df: DataFrame, root: str, dataset: str, fmt: str = "parquet", gather: bool = True) -> None:
    """Write ``df`` (which carries snapshot_id and the partition columns), replacing
    only its snapshots. Rows are grouped by snapshot first, so that a task does not
    leave a small file in every run; large snapshots are split again. Rows read from
    such files are grouped already and need no ``gather``."""
    (
        _writer(df.hint("rebalance", "snapshot_id") if gather else df, fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS, "snapshot_id")
        .save(dataset_path(root, dataset))
    )


def spread_runs(df: DataFrame) -> DataFrame:
    """Deal the snapshots of a small dataset to all cores. Its few rows take less time than
    the folder that each snapshot gets, and one task would make all folders in turn."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "snapshot_id")


def with_run_partitions(df: DataFrame, run_ts) -> DataFrame:
    """Attach tech_year, tech_month, tech_day and run for ``run_ts``: a column name,
    a Column, or a timezone-aware ``datetime`` (one run for every row)."""
    if isinstance(run_ts, dt.datetime):
        if run_ts.tzinfo is None:
            raise ValueError("run_ts must carry a time zone")
        utc = F.lit(run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
        cols = [
            F.date_format(utc, "yyyy").alias("tech_year"),
            F.date_format(utc, "yyyy-MM").alias("tech_month"),
            F.date_format(utc, "yyyy-MM-dd").alias("tech_day"),
            F.date_format(utc, "yyyyMMddHHmmssSSS").alias("run"),
        ]
    else:
        cols = partition_values(F.col(run_ts) if isinstance(run_ts, str) else run_ts)
    return df.select(*[c for c in df.columns if c not in PARTITION_COLUMNS], *cols)


def write_snapshot(df: DataFrame, root: str, dataset: str, run_ts: dt.datetime, fmt: str = "parquet") -> str:
    """Write ``df`` as the single run of ``run_ts`` (overwriting that run's folder
    only, even when ``df`` is empty) and return the run folder."""
    if run_ts.tzinfo is None:
        raise ValueError("run_ts must carry a time zone")
    utc = run_ts.astimezone(dt.timezone.utc)
    folder = run_path(
        root, dataset, utc.strftime("%Y"), utc.strftime("%Y-%m"), utc.strftime("%Y-%m-%d"),
        utc.strftime("%Y%m%d%H%M%S") + f"{utc.microsecond // 1000:03d}",
    )
    _writer(df.drop(*[c for c in PARTITION_COLUMNS if c in df.columns]), fmt).mode("overwrite").save(folder)
    return folder


def ensure_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Iterable[str] = (), fmt: str = "parquet"
) -> None:
    """Create an empty, typed table at ``path`` unless one is already there (save
    mode ``ignore``), so that readers never have to probe for a missing path."""
    writer = spark.createDataFrame([], schema).write.mode("ignore").format(fmt)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)


def write_empty_runs(
    spark: SparkSession, schema: T.StructType, root: str, dataset: str, runs: dict[int, tuple], fmt: str = "parquet"
) -> None:
    """Give each snapshot (id: tech_year, tech_month, tech_day, run) an empty typed folder."""
    empty = spark.createDataFrame([], schema).drop("snapshot_id")

    def write(snapshot_id: int) -> None:
        _writer(empty, fmt).mode("overwrite").save(f"{run_path(root, dataset, *runs[snapshot_id])}/snapshot_id={snapshot_id}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(write, runs))


def read_runs(
    spark: SparkSession, schema: T.StructType, root: str, dataset: str, runs: DataFrame, fmt: str = "parquet"
) -> DataFrame:
    """Read the given snapshots of a dataset back, partition columns typed as strings.

    ``runs`` has one row per snapshot with its partition values. Only the folders of
    their days are listed, and only ids within their range are scanned."""
    full = T.StructType(list(schema.fields) + list(PARTITION_SCHEMA.fields))
    base = dataset_path(root, dataset)
    scope = runs.groupBy(*PARTITION_COLUMNS[:3]).agg(F.min("snapshot_id"), F.max("snapshot_id")).collect()
    if not scope:
        return spark.createDataFrame([], full)
    reader = spark.read.schema(full).option("basePath", base).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    rows = reader.load([f"{base}/tech_year={year}/tech_month={month}/tech_day={day}" for year, month, day, _, _ in scope])
    if fmt == "csv":
        rows = from_csv(rows)
    return (
        rows.where(F.col("snapshot_id").between(min(r[3] for r in scope), max(r[4] for r in scope)))
        .join(runs, ["snapshot_id", "run"], "left_semi")
        .select(*full.fieldNames())
    )
