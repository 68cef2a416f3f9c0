"""Which fields landed records carry, with which JSON types and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.schema import SERVICE_FIELDS
from aerolake.sources.landed import classify_lines
from aerolake.sources.manifests import snapshot_runs


def _json_type(value: Column, text: Column) -> Column:
    """Name of a value's JSON type. Its text tells whole numbers too long for any integer type."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .when(text.rlike("^-?[0-9]+$"), "integer")
        .otherwise("fraction")
    )


def record_fields(landed_lines: DataFrame) -> DataFrame:
    """One row per readable record, field and type: ``snapshot_id``, ``field`` and ``json_type``.

    A service field that a record lacks has the type ``missing``."""
    maps = classify_lines(landed_lines).where("reason is null").select(
        "snapshot_id", F.from_json("line", "map<string, variant>").alias("typed"), F.from_json("line", "map<string, string>").alias("plain")
    )
    entries = F.arrays_zip(F.map_keys("typed").alias("field"), F.map_values("typed").alias("value"), F.map_values("plain").alias("text"))
    found = F.transform(entries, lambda e: F.struct(e["field"].alias("field"), _json_type(e["value"], e["text"]).alias("json_type")))
    lacking = F.array_except(F.array(*map(F.lit, SERVICE_FIELDS)), F.map_keys("typed"))
    missing = F.transform(lacking, lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
    return maps.select("snapshot_id", F.inline(F.array_distinct(F.concat(found, missing))))


def landed_schema_drift(landed_lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per field and JSON type: records and snapshots that have it, and when it was first and last seen.

    ``known`` tells the fields that the service documents from new ones. Lines are summed up by snapshot first, so
    only one row per snapshot, field and type meets the manifests. Times are null if no
    manifest lists the snapshots."""
    counts = record_fields(landed_lines).groupBy("field", "json_type", "snapshot_id").agg(F.count("*").alias("records"))
    taken = snapshot_runs(manifests).select("snapshot_id", "taken_ts")
    return counts.join(taken, "snapshot_id", "left").groupBy("field", "json_type").agg(
        F.first(F.col("field").isin(*SERVICE_FIELDS)).alias("known"),
        F.sum("records").alias("records"),
        F.count("*").alias("snapshots"),
        F.min("taken_ts").alias("first_taken_ts"),
        F.max("taken_ts").alias("last_taken_ts"),
    )
