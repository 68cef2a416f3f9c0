"""Jobs over layers that are already stored: restated zones, compaction and CSV copies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.zoning import assign_zone_of_document
from aerolake.plans.indicators import busiest_airline_by_zone, mean_time_by_zone
from aerolake.plans.pipeline import (
    FLIGHTS_DATASET, LayerRoots, dataset_schemas, read_indicator, read_layer, replace_snapshots, snapshot_partitions,
)
from aerolake.schema import PARTITION_COLUMNS, SNAPSHOT_FLIGHT_SCHEMA
from aerolake.session import shared_dir
from aerolake.sinks.compaction import compact_days, read_history
from aerolake.sinks.interim import settled
from aerolake.sinks.partitioned import read_runs, spread_runs
from aerolake.sources.manifests import snapshot_runs
from aerolake.sources.tables import FlightTables
from aerolake.sources.zones import read_zone_document, with_document_in_force

#: The indicators that depend on zones, from rows that carry their zone.
ZONE_INDICATORS = {
    "most_active_airline_per_continent": busiest_airline_by_zone,
    "avg_flight_duration_per_continent": mean_time_by_zone,
}
RESTATED = "restated_{}"
#: Means of the same rows may differ by this share, as the order of summing differs.
_TOLERANCE = 1e-12


def _same(name: str, kind: str):
    new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
    equal = new.eqNullSafe(old)
    return equal | (F.abs(new - old) <= _TOLERANCE * F.abs(old)) if kind == "double" else equal


def restate_zone_indicators(spark: SparkSession, tables: FlightTables, roots: LayerRoots) -> DataFrame:
    """Recompute the zone indicators with the zones that applied when each snapshot was taken.

    Reads stored bronze and leaves the published indicators as they are; the restated ones
    are stored beside them as ``restated_<dataset>``. One row per snapshot and dataset: the
    zone document used, the number of restated rows, and how many of them the published
    dataset does not have (``added_rows``) or has in excess (``removed_rows``)."""
    shared_dir(spark)
    runs = snapshot_runs(tables.manifests)
    in_force = with_document_in_force(runs, tables.zone_documents, "taken_ts").select("snapshot_id", "doc_id").checkpoint()
    clean = read_layer(spark, tables, roots, "bronze", FLIGHTS_DATASET, SNAPSHOT_FLIGHT_SCHEMA, clean=True).drop(*PARTITION_COLUMNS)
    zoned = assign_zone_of_document(clean.join(in_force, "snapshot_id"), read_zone_document(tables.zone_documents))
    # Complete rows are told from all fields, so these are read once and only what the indicators need is kept.
    zoned = settled(zoned.select("snapshot_id", "continent", "airline_icao", "on_ground", "time"), "zoned-flights")
    partitions = snapshot_partitions(runs)

    def restate(item) -> DataFrame:
        name, indicator = item
        restated = indicator(zoned).checkpoint()
        replace_snapshots(spark, spread_runs(restated), runs, partitions, roots.gold, RESTATED.format(name), gather=False)
        published = read_indicator(spark, tables, roots, name).select(*restated.columns)
        keys, values = ["snapshot_id", "continent"], restated.dtypes[2:]
        same = reduce(lambda a, b: a & b, [_same(*value) for value in values])
        pairs = restated.alias("new").join(published.alias("old"), keys, "full_outer")
        there, before = F.col(f"new.{values[0][0]}").isNotNull(), F.col(f"old.{values[0][0]}").isNotNull()
        differs = ~F.coalesce(same, F.lit(False))
        counts = pairs.groupBy("snapshot_id").agg(
            F.count_if(there).alias("row_count"), F.count_if(there & differs).alias("added_rows"), F.count_if(before & differs).alias("removed_rows")
        )
        return in_force.join(counts, "snapshot_id", "left").withColumn("dataset", F.lit(name))

    with ThreadPoolExecutor(len(ZONE_INDICATORS)) as pool:
        changes = list(pool.map(restate, ZONE_INDICATORS.items()))
    zero = F.lit(0).cast("long")
    return reduce(DataFrame.unionByName, changes).select(
        "snapshot_id", "dataset", "doc_id", *[F.coalesce(c, zero).alias(c) for c in ("row_count", "added_rows", "removed_rows")]
    )


def compact_layers(spark: SparkSession, tables: FlightTables, roots: LayerRoots) -> DataFrame:
    """Merge the files of every day in each of the eight datasets; rows stay as they are.

    One row per layer, dataset and day: ``snapshots`` taken on it, rows stored, and the
    data files that readers opened before and open now."""
    shared_dir(spark)
    runs = snapshot_runs(tables.manifests).select("snapshot_id", *PARTITION_COLUMNS).checkpoint()
    days = runs.groupBy("tech_day").agg(F.count("*").alias("snapshots"))

    def compact(item) -> DataFrame:
        (layer, dataset), schema = item
        root = roots.of(layer)
        files = compact_days(spark, schema, root, dataset, runs)
        rows = read_history(spark, schema, root, dataset, runs).groupBy("tech_day").agg(F.count("*").alias("row_count"))
        return days.join(rows, "tech_day", "left").join(files, "tech_day", "left").select(
            F.lit(layer).alias("layer"), F.lit(dataset).alias("dataset"), "tech_day", "snapshots",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "files_before", "files_after")],
        )

    # One dataset after the other within a layer, as its datasets share a log.
    schemas = dataset_schemas(spark, tables)
    by_layer = [[item for item in schemas.items() if item[0][0] == layer] for layer in ("bronze", "silver", "gold")]
    with ThreadPoolExecutor(len(by_layer)) as pool:
        done = list(pool.map(lambda items: [compact(item) for item in items], by_layer))
    return reduce(DataFrame.unionByName, [report for reports in done for report in reports]).checkpoint()


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Per snapshot the number of rows and sums over a 128-bit hash of each: equal for equal
    rows in any order, copies counted. Hashing skips nulls, so their places are hashed too."""
    values = [value for name in rows.columns for value in (F.col(name), F.isnull(name))]
    halves = [half for seed in (1, 2) for h in [F.xxhash64(F.lit(seed), *values)] for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    sums = [F.sum(half).alias(f"sum_{i}") for i, half in enumerate(halves)]
    return rows.groupBy("snapshot_id").agg(F.count("*").alias("rows"), *sums)


def count_differences(stored: DataFrame, found: DataFrame) -> DataFrame:
    """Per snapshot, the rows that only one of two tables has, copies counted."""
    both = stored.withColumn("_found", F.lit(-1)).unionByName(found.withColumn("_found", F.lit(1)))
    copies = both.groupBy(*stored.columns).agg(F.abs(F.sum("_found")).alias("differing"))
    return copies.groupBy("snapshot_id").agg(F.sum("differing").alias("differing_rows"))


def compare_copies(stored: DataFrame, found: DataFrame) -> DataFrame:
    """Per snapshot the ``row_count`` of ``found`` and its ``differing_rows``: those that only
    one of the two tables has, copies counted.

    All values are compared by hashes summed up per snapshot, which moves no rows. Only the
    rows of snapshots whose sums differ are brought together and counted."""
    old, new = _fingerprints(stored), _fingerprints(found)
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in old.columns[1:]])
    pairs = old.alias("old").join(new.alias("new"), "snapshot_id", "full_outer")
    counts = pairs.select("snapshot_id", F.col("new.rows").alias("row_count"), same.alias("same")).checkpoint()
    changed = counts.where(~F.col("same")).select("snapshot_id")
    if changed.isEmpty():
        return counts.select("snapshot_id", "row_count", F.lit(0).cast("long").alias("differing_rows"))
    changed = settled(changed, "changed-snapshots")
    differing = count_differences(*[rows.join(changed, "snapshot_id", "left_semi") for rows in (stored, found)])
    return counts.join(differing, "snapshot_id", "left").select("snapshot_id", "row_count", F.coalesce("differing_rows", F.lit(0)).alias("differing_rows"))


def publish_csv(spark: SparkSession, tables: FlightTables, roots: LayerRoots, csv_roots: LayerRoots) -> DataFrame:
    """Copy the eight stored datasets to CSV files with a header and read them back.

    One row per snapshot and dataset: the rows found in the CSV files, and how many rows,
    copies included, are only in the dataset or only in the files. Each snapshot's files
    replace those of an earlier copy."""
    shared_dir(spark)
    runs = snapshot_runs(tables.manifests).checkpoint()
    partitions = snapshot_partitions(runs)

    def publish(item) -> DataFrame:
        (layer, dataset), schema = item
        stored = read_history(spark, schema, roots.of(layer), dataset, runs).select(*schema.fieldNames())
        # Stored rows lie together by snapshot already.
        rows = spread_runs(stored) if layer == "gold" else stored
        replace_snapshots(spark, rows, runs, partitions, csv_roots.of(layer), dataset, "csv", gather=False)
        found = read_runs(spark, schema, csv_roots.of(layer), dataset, runs, "csv").select(*schema.fieldNames())
        return runs.join(compare_copies(stored, found), "snapshot_id", "left").select(
            "snapshot_id", F.lit(layer).alias("layer"), F.lit(dataset).alias("dataset"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "differing_rows")],
        )

    with ThreadPoolExecutor(4) as pool:
        return reduce(DataFrame.unionByName, pool.map(publish, dataset_schemas(spark, tables).items()))
