"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolake.session import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder that no earlier run has used; nothing is created yet."""
    return f"{shared_dir(spark)}/llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes the rows as Parquet and reads them back.

    Later steps then start from files that outlive any executor, and Spark knows the
    table's true size when it picks a join."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
