"""Raw flight rows of every listed snapshot, whatever format it landed in.

A snapshot listed as ``parquet`` brings its rows of ``flight_reports``; one listed as
``jsonl`` brings its parsed landed lines. Rows of snapshots that no manifest lists
are left out. The manifest side of both semi-joins is one row per snapshot (grouped
from the deliveries), so Catalyst broadcasts it by size and the flight rows are
never shuffled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.cleaning import clean_flights
from aerolake.schema import SERVICE_FIELDS
from aerolake.sources.landed import ingest_landed_json
from aerolake.sources.manifests import snapshot_runs
from aerolake.sources.tables import FlightTables


def raw_flight_rows(reports: DataFrame, landed_lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """snapshot_id and the 18 service fields of each raw row, repeats kept. A
    snapshot's format is that of its first delivery, so a snapshot delivered in two
    formats is still read from one source."""
    return raw_rows_of_runs(reports, landed_lines, snapshot_runs(manifests))


def raw_rows_of_runs(reports: DataFrame, landed_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The same for snapshots whose ``snapshot_id`` and ``format`` are at hand."""
    kinds = runs.select("snapshot_id", "format")
    parquet_ids = kinds.where(F.col("format") == "parquet").select("snapshot_id")
    jsonl_ids = kinds.where(F.col("format") == "jsonl").select("snapshot_id")
    from_reports = reports.join(parquet_ids, "snapshot_id", "left_semi").select("snapshot_id", *SERVICE_FIELDS)
    from_lines = (
        ingest_landed_json(landed_lines.join(jsonl_ids, "snapshot_id", "left_semi"))
        .select("snapshot_id", *SERVICE_FIELDS)
    )
    return from_reports.unionByName(from_lines)


def bronze_rows(tables: FlightTables) -> DataFrame:
    """Raw rows of every snapshot listed in the manifests."""
    return raw_flight_rows(tables.reports, tables.landed_lines, tables.manifests)


def silver_rows(tables: FlightTables) -> DataFrame:
    """Clean rows of every listed snapshot (repeats kept)."""
    return clean_flights(bronze_rows(tables))
