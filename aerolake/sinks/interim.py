"""Small intermediate tables that are joined back to flight rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from aerolake.session import shared_dir


def settled(small: DataFrame, purpose: str) -> DataFrame:
    """Writes an aggregate to the shared folder and reads it back.

    Spark guesses an aggregate's size from the rows below it, and would shuffle all
    flights to meet a table of a few kilobytes. From files it knows the true size: it
    broadcasts the table while it is small and shuffles if it ever is not."""
    path = f"{shared_dir(small.sparkSession)}/interim/{purpose}-{uuid.uuid4().hex}"
    small.write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)
