"""Access to the landed tables of one data folder.

Every table is one Parquet dataset named ``<name>.parquet`` under the folder.
Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FlightTables:
    """The landed tables of one collector deployment."""

    spark: SparkSession
    data_dir: str
    delivered: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

    @property
    def reports(self) -> DataFrame:
        """One row per flight per snapshot, as delivered in Parquet snapshots."""
        return self.table("flight_reports")

    @property
    def manifests(self) -> DataFrame:
        """One row per delivery of a landed snapshot."""
        return self.table("snapshot_manifests") if self.delivered is None else self.delivered

    def with_deliveries(self, batch: DataFrame) -> FlightTables:
        """The same tables, with only the snapshots of ``batch`` in the manifests: its own
        deliveries, which the manifest table may not list yet, and those listed before."""
        listed = self.manifests.select(*batch.columns).join(batch.select("snapshot_id").distinct(), "snapshot_id", "left_semi")
        return replace(self, delivered=batch.unionByName(listed).distinct())

    @property
    def landed_lines(self) -> DataFrame:
        """Raw lines of JSON-lines snapshots."""
        return self.table("landed_lines")

    @property
    def zone_documents(self) -> DataFrame:
        return self.table("zone_documents")

    @property
    def past_flights(self) -> DataFrame:
        """Completed and cancelled flights of the weeks before, one row each."""
        return self.table("past_flights")

    @property
    def departures(self) -> DataFrame:
        """When each flight was due to leave and left, one row per flight."""
        return self.table("flight_departures")

    @property
    def airports(self) -> DataFrame:
        return self.table("airports")

    @property
    def airlines(self) -> DataFrame:
        return self.table("airlines")

    @property
    def aircraft_types(self) -> DataFrame:
        return self.table("aircraft_types")
