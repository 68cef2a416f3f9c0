"""Ready-to-run jobs: each takes a session and the folder of landed tables and
returns the result as a lazy DataFrame (writing jobs return what they wrote).

These are the entry points a scheduler or notebook calls; the functions they wrap
take DataFrames and can be composed freely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans import (
    arrivals,
    breaks,
    drift,
    ground,
    history,
    indicators,
    learning,
    network,
    pipeline,
    punctuality,
    quality,
    recovery,
    routes,
    sketches,
    spatial,
    stored,
    thinning,
    tracks,
    traffic,
    withdrawal,
)
from aerolake.schema import SNAPSHOT_FLIGHT_SCHEMA
from aerolake.session import lake_root
from aerolake.sources import landed, manifests, zones
from aerolake.sources.flights import bronze_rows, silver_rows
from aerolake.sources.tables import FlightTables
from aerolake.streaming.positions import read_positions, upsert_positions


def _tables(spark: SparkSession, data_dir: str) -> FlightTables:
    return FlightTables(spark, data_dir)


def _silver_and_zones(spark: SparkSession, data_dir: str):
    t = _tables(spark, data_dir)
    return silver_rows(t), zones.latest_zone_boxes(t.zone_documents)


# --- the project's six indicators -------------------------------------------------


def most_active_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.most_active_airline(silver_rows(_tables(spark, data_dir)))


def most_active_airline_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.most_active_airline_per_continent(*_silver_and_zones(spark, data_dir))


def longest_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.longest_flight(silver_rows(_tables(spark, data_dir)))


def avg_flight_duration_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.avg_flight_duration_per_continent(*_silver_and_zones(spark, data_dir))


def aircraft_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.aircraft_manufacturer(silver_rows(_tables(spark, data_dir)))


def top_3_aircraft_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.top_3_aircraft_models(silver_rows(_tables(spark, data_dir)))


def assign_zone_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, boxes = _silver_and_zones(spark, data_dir)
    return indicators.zone_labels(flights, boxes, "as_coded")


def assign_zone_geographic(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, boxes = _silver_and_zones(spark, data_dir)
    return indicators.zone_labels(flights, boxes, "geographic")


# --- route questions --------------------------------------------------------------


def top_regional_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return routes.top_regional_airline(silver_rows(t), t.airports)


def longest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return routes.longest_route(silver_rows(t), t.airports)


def avg_route_length_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return routes.avg_route_length_per_continent(silver_rows(t), t.airports)


def ongoing_flight_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return routes.ongoing_flight_durations(silver_rows(t), t.departures, t.airports)


def top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return routes.top_manufacturer(silver_rows(t), t.aircraft_types)


def top_models_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return routes.top_models_per_country(silver_rows(t), t.airlines)


# --- sources ------------------------------------------------------------------------


def ingest_landed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed line; unreadable lines and per-snapshot parsed/rejected
    counts are written under the lake's quarantine folder."""
    records, _ = landed.ingest_with_quarantine(
        _tables(spark, data_dir).landed_lines, f"{lake_root(spark, data_dir)}/quarantine/landed_lines"
    )
    return records


def landed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.landed_line_rejects(_tables(spark, data_dir).landed_lines)


def read_zone_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.read_zone_document(_tables(spark, data_dir).zone_documents)


def zone_document_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_document_diff(_tables(spark, data_dir).zone_documents)


def write_dated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """File every snapshot's manifest entry under its dated run; return the partition values."""
    return pipeline.write_manifest_runs(spark, _tables(spark, data_dir), _lake(spark, data_dir, "parquet"))


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.late_snapshot_report(_tables(spark, data_dir).manifests)


def missed_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.missed_poll_report(_tables(spark, data_dir).manifests)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.duplicate_delivery_report(_tables(spark, data_dir).manifests)


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_rows(_tables(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rows(_tables(spark, data_dir))


# --- written layers -----------------------------------------------------------------


def _lake(spark: SparkSession, data_dir: str, fmt: str) -> pipeline.LayerRoots:
    """Parquet layers lie in the lake itself, those of another format in a folder of its name."""
    lake = lake_root(spark, data_dir)
    return pipeline.LayerRoots.under(lake if fmt == "parquet" else f"{lake}/{fmt}")


def load_bronze_layer(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write every snapshot's raw rows to bronze; return the rows as written."""
    t, roots = _tables(spark, data_dir), _lake(spark, data_dir, fmt)
    pipeline.load_bronze(spark, t, roots, fmt=fmt)
    return pipeline.read_layer(spark, t, roots, "bronze", pipeline.FLIGHTS_DATASET, SNAPSHOT_FLIGHT_SCHEMA, fmt)


def load_silver_layer(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean every snapshot's raw rows into silver; return the rows as written."""
    t, roots = _tables(spark, data_dir), _lake(spark, data_dir, fmt)
    pipeline.load_silver(spark, t, roots, fmt=fmt)
    return pipeline.read_layer(spark, t, roots, "silver", pipeline.FLIGHTS_DATASET, SNAPSHOT_FLIGHT_SCHEMA, fmt)


def publish_gold_layer(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the six indicators for every snapshot; return their row counts."""
    report = pipeline.publish_gold(spark, _tables(spark, data_dir), _lake(spark, data_dir, fmt), fmt=fmt)
    return report.select("snapshot_id", "dataset", "row_count", "error")


def snapshot_refresh_run(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Refresh all layers for the most recently landed snapshot; return its report."""
    t = _tables(spark, data_dir)
    latest = t.manifests.orderBy(F.col("landed_ts").desc(), F.col("snapshot_id").desc()).select("snapshot_id").first()
    ids = [] if latest is None else [latest[0]]
    return pipeline.run_pipeline(spark, t, _lake(spark, data_dir, fmt), ids, fmt)


def history_backfill(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Refresh all layers for every snapshot ever landed, once each."""
    return pipeline.run_pipeline(spark, _tables(spark, data_dir), _lake(spark, data_dir, fmt), fmt=fmt)


def gold_layer_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every snapshot, then compare the reported indicator rows with those stored."""
    t, roots = _tables(spark, data_dir), _lake(spark, data_dir, "parquet")
    return pipeline.gold_readback(spark, t, roots, pipeline.run_pipeline(spark, t, roots))


def restate_zone_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze and publish the indicators, then restate those that depend on zones."""
    t, roots = _tables(spark, data_dir), _lake(spark, data_dir, "parquet")
    pipeline.refresh(spark, t, roots, layers=("bronze", "gold"))
    return stored.restate_zone_indicators(spark, t, roots)


def compact_layer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every snapshot, then merge each day's files in all datasets."""
    t, roots = _tables(spark, data_dir), _lake(spark, data_dir, "parquet")
    pipeline.run_pipeline(spark, t, roots)
    return stored.compact_layers(spark, t, roots)


def publish_csv_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every snapshot, then copy all datasets to CSV files and compare them."""
    t, roots = _tables(spark, data_dir), _lake(spark, data_dir, "parquet")
    pipeline.run_pipeline(spark, t, roots)
    return stored.publish_csv(spark, t, roots, _lake(spark, data_dir, "csv"))


def withdraw_aircraft(spark: SparkSession, data_dir: str, registrations: Sequence[str] | None = None) -> DataFrame:
    """Refresh every snapshot, then take aircraft out of all layers: those listed, or by
    default those whose registration was sent by several transponders."""
    t, roots = _tables(spark, data_dir), _lake(spark, data_dir, "parquet")
    pipeline.run_pipeline(spark, t, roots)
    if registrations is None:
        conflicts = quality.transponder_registration_conflicts(silver_rows(t)).where("kind = 'registration'")
        listed = conflicts.select(F.col("value").alias("registration"))
    else:
        listed = spark.createDataFrame([(r,) for r in registrations], "registration string")
    return withdrawal.withdraw_aircraft(spark, t, roots, listed)


# --- data quality -------------------------------------------------------------------


def snapshot_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.snapshot_validation_report(bronze_rows(t), t.manifests, t.landed_lines)


def recover_incomplete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery.recover_incomplete_reports(bronze_rows(_tables(spark, data_dir)))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_profile(bronze_rows(_tables(spark, data_dir)))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.manifest_reconciliation(t.reports, t.landed_lines, t.manifests)


def stale_report_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.stale_report_share(silver_rows(t), t.manifests)


def out_of_range_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_range_positions(silver_rows(_tables(spark, data_dir)))


def transponder_registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.transponder_registration_conflicts(silver_rows(_tables(spark, data_dir)))


def callsign_airline_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.callsign_airline_mismatch(silver_rows(_tables(spark, data_dir)))


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.unknown_code_report(silver_rows(t), t.airports, t.airlines, t.aircraft_types)


def zone_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.zone_overlap_report(silver_rows(t), zones.read_zone_document(t.zone_documents))


def axis_order_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.axis_order_sensitivity(*_silver_and_zones(spark, data_dir))


# --- history ------------------------------------------------------------------------


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.busiest_airports(silver_rows(t), t.airports)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.top_routes(silver_rows(_tables(spark, data_dir)))


def route_airline_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.route_airline_competition(silver_rows(_tables(spark, data_dir)))


def distinct_aircraft_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.distinct_aircraft_per_airline(silver_rows(_tables(spark, data_dir)))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fleet_utilization(silver_rows(_tables(spark, data_dir)))


def flight_observed_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.flight_observed_span(silver_rows(_tables(spark, data_dir)))


def latest_position_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_position_per_flight(silver_rows(_tables(spark, data_dir)))


def dedupe_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.dedupe_flight_reports(_tables(spark, data_dir).reports)


def daily_airline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.daily_airline_activity(silver_rows(t), t.manifests)


def airline_activity_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.airline_activity_moving_average(silver_rows(t), t.manifests)


def hourly_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.hourly_zone_traffic(silver_rows(t), t.manifests, zones.latest_zone_boxes(t.zone_documents))


def snapshot_flight_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.snapshot_flight_churn(bronze_rows(t), t.manifests)


def airline_activity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return breaks.airline_activity_breaks(_tables(spark, data_dir).past_flights)


# --- traffic ------------------------------------------------------------------------


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.grid_density(silver_rows(_tables(spark, data_dir)))


def altitude_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.altitude_band_distribution(*_silver_and_zones(spark, data_dir))


def flight_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.flight_phase_counts(*_silver_and_zones(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.traffic_rollup(*_silver_and_zones(spark, data_dir))


def airline_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airline_zone_share(*_silver_and_zones(spark, data_dir))


def manufacturer_share_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return traffic.manufacturer_share_per_zone(silver_rows(t), zones.latest_zone_boxes(t.zone_documents), t.aircraft_types)


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return traffic.country_traffic(silver_rows(t), t.airlines)


# --- tracks -------------------------------------------------------------------------


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.flight_tracks(silver_rows(_tables(spark, data_dir)))


def track_distance_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_distance_per_flight(silver_rows(_tables(spark, data_dir)))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.position_jumps(silver_rows(_tables(spark, data_dir)))


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.zone_transitions(*_silver_and_zones(spark, data_dir))


def holding_pattern_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.holding_pattern_candidates(silver_rows(_tables(spark, data_dir)))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return thinning.simplified_tracks(silver_rows(_tables(spark, data_dir)))


# --- sketches and the route network ---------------------------------------------------


def approx_distinct_aircraft_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_aircraft_per_airline(silver_rows(_tables(spark, data_dir)))


def approx_altitude_quantiles_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_altitude_quantiles_per_zone(*_silver_and_zones(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_routes(silver_rows(_tables(spark, data_dir)))


def sample_reports_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_reports_per_airline(silver_rows(_tables(spark, data_dir)))


def route_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.pagerank(network.route_edges(silver_rows(_tables(spark, data_dir))))


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.connected_components(network.route_edges(silver_rows(_tables(spark, data_dir))))


def min_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = silver_rows(_tables(spark, data_dir))
    return network.min_hops_from_hub(network.route_edges(clean), clean)


def shortest_routes_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return network.shortest_routes(network.route_lengths(silver_rows(t), t.airports))


# --- distances ------------------------------------------------------------------------


def nearest_airport_for_grounded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spatial.nearest_airport_for_grounded(silver_rows(t), t.airports)


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spatial.airport_movements(silver_rows(t), t.airports)


def airport_ground_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ground.airport_ground_occupancy(silver_rows(t), t.airports)


def proximity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.proximity_conflicts(silver_rows(_tables(spark, data_dir)))


# --- models ---------------------------------------------------------------------------


def position_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.position_clusters_kmeans(silver_rows(_tables(spark, data_dir)))


def on_ground_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.on_ground_classifier(silver_rows(_tables(spark, data_dir)))


def altitude_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return learning.altitude_anomaly_scores(silver_rows(t), t.aircraft_types)


def aircraft_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return learning.aircraft_code_imputation(bronze_rows(t), silver_rows(t), t.aircraft_types)


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return learning.destination_prediction(silver_rows(t), t.past_flights, t.airports)


def merge_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every snapshot's clean rows into the current-position table of the
    lake and return the table. The merge keeps the newest report per flight and
    the first time it was seen, so arrival order does not matter."""
    table = f"{lake_root(spark, data_dir)}/current_positions"
    upsert_positions(spark, silver_rows(_tables(spark, data_dir)), table)
    return read_positions(spark, table)


def speed_outliers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.speed_outliers_by_model(silver_rows(_tables(spark, data_dir)))


def airline_fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return routes.airline_fleet_mix(silver_rows(t), t.aircraft_types)


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.flight_legs(silver_rows(_tables(spark, data_dir)))


def feed_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.feed_latency_percentiles(_tables(spark, data_dir).manifests)


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return punctuality.airline_punctuality(t.past_flights, t.departures, silver_rows(t))


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return drift.landed_schema_drift(t.landed_lines, t.manifests)


def arrival_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes forecasts for the flights in the air; returns those for the latest past week."""
    t = _tables(spark, data_dir)
    current = arrivals.current_forecasts(silver_rows(t), t.departures, t.past_flights, t.airports)
    arrivals.write_forecasts(current, f"{lake_root(spark, data_dir)}/arrival_forecasts")
    return arrivals.checked_forecasts(t.past_flights, t.airports)
