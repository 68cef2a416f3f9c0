"""JSON-lines snapshots: fixed-schema parsing and quarantine of unreadable lines.

Lines are parsed once with ``from_json`` against the fixed 18-field schema (no
schema inference). Spark keeps partial results, so a field of the wrong JSON type
becomes null on its own while the rest of the record survives: integer fields use
Spark's strict bigint reader (a quoted number or a fraction gives null), and string
and coordinate fields are read as VARIANT and kept only when the JSON value is a
string, respectively a number; a bare ``NaN`` token reads as floating NaN. Whether a
line is a JSON object at all is decided by a strict parser on a copy of the line in
which bare non-numeric number tokens are replaced by ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.schema import DOUBLE_FIELDS, FLIGHT_SCHEMA, SERVICE_FIELDS, STRING_FIELDS
from aerolake.sinks.interim import settled
from aerolake.sql import with_views

REJECT_REASONS = ("empty", "not_json", "not_object")
QUARANTINE_SCHEMA = "line_no bigint, line string, reason string, snapshot_id bigint"

# Bare NaN / Infinity tokens after a key; JSON proper has no such literals.
_NON_NUMERIC_TOKEN = r"(:\s*)[-+]?(NaN|Infinity)\b"


def _reject_reason(line: Column) -> Column:
    strict = F.regexp_replace(line, _NON_NUMERIC_TOKEN, "$1null")
    return (
        F.when(F.trim(line, F.lit(" \t\r\n")) == "", F.lit("empty"))
        .when(F.json_object_keys(strict).isNotNull(), F.lit(None).cast("string"))
        .when(F.try_parse_json(strict).isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def distinct_lines(landed_lines: DataFrame) -> DataFrame:
    """One row per (snapshot_id, line_no); retried uploads repeat identical lines."""
    return landed_lines.select("snapshot_id", "line_no", "line").dropDuplicates(["snapshot_id", "line_no"])


def classify_lines(landed_lines: DataFrame) -> DataFrame:
    """Distinct lines with ``reason`` (null for a readable JSON object)."""
    return distinct_lines(landed_lines).withColumn("reason", _reject_reason(F.col("line")))


# Fields read as VARIANT so that their JSON type can be checked: strings must be JSON
# strings and coordinates JSON numbers (or a bare NaN); integer fields are parsed
# strictly by the bigint reader, which already rejects quoted numbers and fractions.
_CHECKED_FIELDS = STRING_FIELDS + DOUBLE_FIELDS
_PARSE_SCHEMA = T.StructType(
    [T.StructField(f, T.VariantType() if f in _CHECKED_FIELDS else FLIGHT_SCHEMA[f].dataType) for f in SERVICE_FIELDS]
)
_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _typed(name: str) -> Column:
    v = F.col(name)
    kind = F.schema_of_variant(v)
    if name in STRING_FIELDS:
        return F.when(kind == "STRING", F.variant_get(v, "$", "string")).alias(name)
    return F.when(kind.rlike(_NUMERIC_TYPE), F.try_variant_get(v, "$", "double")).alias(name)


def parse_classified(classified: DataFrame) -> DataFrame:
    """Readable lines of a classified frame as flight records.

    A field of the wrong JSON type becomes null on its own. The record is expanded
    with a generator so that each line is parsed once; field-by-field access would
    let Catalyst split the parse per field."""
    record = F.from_json(F.col("line"), _PARSE_SCHEMA)
    return (
        classified.where(F.col("reason").isNull())
        .select("snapshot_id", "line_no", F.inline(F.array(record)))
        .select("snapshot_id", "line_no", *[_typed(f) if f in _CHECKED_FIELDS else F.col(f) for f in SERVICE_FIELDS])
    )


def ingest_landed_json(landed_lines: DataFrame) -> DataFrame:
    """Good records of landed JSON lines: snapshot_id, line_no and the 18 fields."""
    return parse_classified(classify_lines(landed_lines))


def quarantined_lines(landed_lines: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, with their snapshot, position, text and reason."""
    return classify_lines(landed_lines).where(F.col("reason").isNotNull())


def landed_line_rejects(landed_lines: DataFrame) -> DataFrame:
    """Unreadable lines counted per snapshot and reason."""
    return (
        quarantined_lines(landed_lines)
        .groupBy("snapshot_id", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def parse_counts(landed_lines: DataFrame) -> DataFrame:
    """Per snapshot, parsed and rejected line counts (one pass over the lines)."""
    return (
        classify_lines(landed_lines)
        .groupBy("snapshot_id")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("parsed_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
        )
    )


def ingest_with_quarantine(landed_lines: DataFrame, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines and write the unreadable ones to a quarantine table
    partitioned by snapshot (``<quarantine_dir>/lines``, each snapshot's partition
    replaced on rerun, and emptied once all its lines are readable). Writes the parsed and rejected counts per snapshot to
    ``<quarantine_dir>/counts`` and returns (good records, counts read back)."""
    classified = settled(classify_lines(landed_lines), "classified-lines")
    (
        classified.where(F.col("reason").isNotNull())
        .select("snapshot_id", "line_no", "line", "reason")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(f"{quarantine_dir}/lines")
    )
    counts = classified.groupBy("snapshot_id").agg(
        F.count_if(F.col("reason").isNull()).alias("parsed_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )
    counts.write.mode("overwrite").parquet(f"{quarantine_dir}/counts")
    spark = landed_lines.sparkSession
    counts = spark.read.parquet(f"{quarantine_dir}/counts")
    held = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{quarantine_dir}/lines")
    mended = held.select("snapshot_id").distinct().join(counts.where("rejected_lines = 0"), "snapshot_id", "left_semi")
    for (snapshot_id,) in mended.collect():
        empty = spark.createDataFrame([], QUARANTINE_SCHEMA).drop("snapshot_id")
        empty.write.mode("overwrite").parquet(f"{quarantine_dir}/lines/snapshot_id={snapshot_id}")
    return parse_classified(classified), counts


def read_flight_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files as lines: source file and line text, one row per
    line. Files are read by the executors in parallel; nothing is inferred."""
    return spark.read.text(path).select(F.input_file_name().alias("source"), F.col("value").alias("line"))


def read_flights(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Flight records of landed JSON-lines files with the fixed schema, and the
    quarantined lines (source, line, reason) that are not JSON objects."""
    lines = read_flight_lines(spark, path).withColumn("reason", _reject_reason(F.col("line")))
    record = F.from_json(F.col("line"), _PARSE_SCHEMA)
    good = (
        lines.where(F.col("reason").isNull())
        .select("source", F.inline(F.array(record)))
        .select("source", *[_typed(f) if f in _CHECKED_FIELDS else F.col(f) for f in SERVICE_FIELDS])
    )
    return good, lines.where(F.col("reason").isNotNull())


# Reference SQL (DuckDB) for the landed-line queries.
INGEST_LANDED_JSON_SQL = with_views("SELECT * FROM parsed_lines", "parsed_lines")

LANDED_LINE_REJECTS_SQL = with_views(
    "SELECT snapshot_id, reason, count(*) AS lines FROM classified_lines WHERE reason IS NOT NULL GROUP BY 1, 2",
    "classified_lines",
)
