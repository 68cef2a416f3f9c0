"""Every query with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import pytest

from aerolake import jobs
from aerolake.plans import indicators, recovery, routes
from aerolake.sources import landed, manifests, zones
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# query name -> (job, reference SQL, columns to compare or None for all)
CASES = {
    "most_active_airline": (jobs.most_active_airline, indicators.MOST_ACTIVE_AIRLINE_SQL, None),
    "most_active_airline_per_continent": (
        jobs.most_active_airline_per_continent,
        indicators.MOST_ACTIVE_AIRLINE_PER_CONTINENT_SQL,
        None,
    ),
    "longest_flight": (jobs.longest_flight, indicators.LONGEST_FLIGHT_SQL, ["snapshot_id", "id", "time"]),
    "avg_flight_duration_per_continent": (
        jobs.avg_flight_duration_per_continent,
        indicators.AVG_FLIGHT_DURATION_PER_CONTINENT_SQL,
        None,
    ),
    "aircraft_manufacturer": (jobs.aircraft_manufacturer, indicators.AIRCRAFT_MANUFACTURER_SQL, None),
    "top_3_aircraft_models": (jobs.top_3_aircraft_models, indicators.TOP_3_AIRCRAFT_MODELS_SQL, None),
    "assign_zone_as_coded": (jobs.assign_zone_as_coded, indicators.ASSIGN_ZONE_AS_CODED_SQL, None),
    "assign_zone_geographic": (jobs.assign_zone_geographic, indicators.ASSIGN_ZONE_GEOGRAPHIC_SQL, None),
    "top_regional_airline": (jobs.top_regional_airline, routes.TOP_REGIONAL_AIRLINE_SQL, None),
    "longest_route": (jobs.longest_route, routes.LONGEST_ROUTE_SQL, None),
    "avg_route_length_per_continent": (
        jobs.avg_route_length_per_continent,
        routes.AVG_ROUTE_LENGTH_PER_CONTINENT_SQL,
        None,
    ),
    "top_manufacturer": (jobs.top_manufacturer, routes.TOP_MANUFACTURER_SQL, None),
    "top_models_per_country": (jobs.top_models_per_country, routes.TOP_MODELS_PER_COUNTRY_SQL, None),
    "airline_fleet_mix": (jobs.airline_fleet_mix, routes.AIRLINE_FLEET_MIX_SQL, None),
    "ongoing_flight_durations": (jobs.ongoing_flight_durations, routes.ONGOING_FLIGHT_DURATIONS_SQL, None),
    "recover_incomplete_reports": (jobs.recover_incomplete_reports, recovery.RECOVER_INCOMPLETE_REPORTS_SQL, None),
    "ingest_landed_json": (jobs.ingest_landed_json, landed.INGEST_LANDED_JSON_SQL, None),
    "landed_line_rejects": (jobs.landed_line_rejects, landed.LANDED_LINE_REJECTS_SQL, None),
    "read_zone_document": (jobs.read_zone_document, zones.READ_ZONE_DOCUMENT_SQL, None),
    "zone_document_diff": (jobs.zone_document_diff, zones.ZONE_DOCUMENT_DIFF_SQL, None),
    "write_dated_partitions": (jobs.write_dated_partitions, manifests.WRITE_DATED_PARTITIONS_SQL, None),
    "missed_poll_report": (jobs.missed_poll_report, manifests.MISSED_POLL_REPORT_SQL, None),
    "late_snapshot_report": (jobs.late_snapshot_report, manifests.LATE_SNAPSHOT_REPORT_SQL, None),
    "duplicate_delivery_report": (jobs.duplicate_delivery_report, manifests.DUPLICATE_DELIVERY_REPORT_SQL, None),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_cache, name, scale):
    job, sql, columns = CASES[name]
    folder = data_dir(scale)
    result = job(spark, folder)
    cols = columns or result.columns
    expected = duck_cache(folder).execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    assert_same_rows(result, expected, cols, digits=3 if name in ("longest_route",) else 6)
