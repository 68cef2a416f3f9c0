"""Hand-built snapshot with known answers: sentinels, NaN, box edges and overlaps,
both axis orders, ties, grounded rows and an unknown airport. All rows are made up
for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from aerolake.operators.cleaning import airborne, clean_flights, drop_incomplete, nullify_sentinels
from aerolake.operators.zoning import assign_zone
from aerolake.plans import indicators, routes
from aerolake.schema import FLIGHT_SCHEMA, SERVICE_FIELDS, SNAPSHOT_FLIGHT_SCHEMA

# (id, latitude, longitude, on_ground, airline_icao, airline_iata, aircraft_code, time, origin, destination, overrides)
GOLDEN = [
    ("g01", 48, 2, 0, "AAA", "A1", "M1", 100, "EU1", "EU2", {}),
    ("g02", 40, 40, 0, "AAA", "A1", "M1", 200, "EU2", "EU1", {}),
    ("g03", 45, 35, 0, "AAA", "A1", "M2", 300, "EU1", "AS1", {}),
    ("g04", 40, -100, 0, "BBB", "B1", "M1", 400, "NA1", "NA2", {}),
    ("g05", 38, -90, 0, "BBB", "B1", "M3", 500, "NA2", "NA1", {}),
    ("g06", 50, -30, 0, "BBB", "B1", "M3", 600, "NA1", "EU1", {}),
    ("g07", 44, 10, 0, "CCC", "C1", "M2", 700, "EU1", "ZZZ", {}),
    ("g08", 35, 140, 1, "AAA", "A1", "M3", 900, "AS1", "NA1", {}),
    ("g09", 50, 5, 1, "AAA", "A1", "M4", 900, "EU1", "EU2", {}),
    ("g10", 40, 40, 2, "BBB", "B1", "M1", 400, "EU1", "EU2", {"callsign": "n/a"}),
    ("g11", 40, 40, 0, "CCC", "C1", "M2", 999, "EU1", "EU2", {"number": "N/A"}),
    ("g12", 40, 40, 0, "CCC", "C1", "M2", 999, "EU1", "EU2", {"callsign": ""}),
    ("g13", 40, 40, 0, "CCC", "C1", "M2", 999, "EU1", "EU2", {"registration": "NaN"}),
    ("g14", 40, 40, 0, "CCC", "C1", "M2", 999, "EU1", "EU2", {"altitude": None}),
    ("g15", float("nan"), 40, 0, "CCC", "C1", "M2", 999, "EU1", "EU2", {}),
]

ZONES = [
    (0, "europe", -10.0, 70.0, 45.0, 35.0),
    (1, "northamerica", -170.0, 72.0, -50.0, 12.0),
    (2, "southamerica", -85.0, 14.0, -30.0, -56.0),
    (3, "oceania", 110.0, -10.0, 180.0, -50.0),
    (4, "asia", 40.0, 75.0, 180.0, -12.0),
    (5, "africa", -20.0, 37.0, 52.0, -36.0),
]

AS_CODED = {"g01": "asia", "g02": "europe", "g03": "europe", "g04": "other", "g05": "other", "g06": "africa",
            "g07": "asia", "g08": "other", "g09": "asia", "g10": "europe"}
GEOGRAPHIC = {"g01": "europe", "g02": "europe", "g03": "europe", "g04": "northamerica", "g05": "northamerica",
              "g06": "other", "g07": "europe", "g08": "asia", "g09": "europe", "g10": "europe"}


def _row(spec):
    ident, lat, lon, ground, icao, iata, code, time, origin, dest, over = spec
    values = {f: ("x" if FLIGHT_SCHEMA[f].dataType.simpleString() == "string" else 1) for f in SERVICE_FIELDS}
    values.update(
        id=ident, latitude=float(lat), longitude=float(lon), on_ground=ground, airline_icao=icao, airline_iata=iata,
        aircraft_code=code, time=time, origin_airport_iata=origin, destination_airport_iata=dest,
    )
    values.update(over)
    return (1, *[values[f] for f in SERVICE_FIELDS])


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([_row(s) for s in GOLDEN], SNAPSHOT_FLIGHT_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_flights(raw)


@pytest.fixture(scope="module")
def boxes(spark):
    return spark.createDataFrame(ZONES, "priority int, zone string, tl_x double, tl_y double, br_x double, br_y double")


@pytest.fixture(scope="module")
def airports(spark):
    rows = [("EU1", 50.0, 5.0, "europe"), ("EU2", 40.0, 20.0, "europe"), ("NA1", 40.0, -75.0, "northamerica"),
            ("NA2", 35.0, -120.0, "northamerica"), ("AS1", 35.0, 140.0, "asia")]
    return spark.createDataFrame(rows, "iata string, latitude double, longitude double, continent string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning(raw, clean):
    assert sorted(r["id"] for r in clean.collect()) == [f"g{i:02d}" for i in range(1, 11)]
    assert airborne(clean).count() == 7
    two_step = drop_incomplete(nullify_sentinels(raw))
    assert rows(two_step, "id") == rows(clean, "id")
    assert rows(clean_flights(clean), "id") == rows(clean, "id")
    assert clean.where(F.col("id") == "g10").first()["callsign"] == "n/a"


@pytest.mark.parametrize("axes,want", [("as_coded", AS_CODED), ("geographic", GEOGRAPHIC)])
def test_zones(clean, boxes, axes, want):
    got = {r["id"]: r["continent"] for r in assign_zone(clean, boxes, axes=axes).collect()}
    assert got == want


def test_zone_of_null_and_no_boxes(spark, boxes):
    pts = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0)], "latitude double, longitude double")
    assert {r["continent"] for r in assign_zone(pts, boxes).collect()} == {"other"}
    none = boxes.where("false")
    flat = spark.createDataFrame([(48.0, 2.0)], "latitude double, longitude double")
    assert assign_zone(flat, none).first()["continent"] == "other"


def test_antimeridian_box_matches_nothing(spark):
    box = spark.createDataFrame([(0, "pacific", 150.0, 60.0, -130.0, -40.0)],
                                "priority int, zone string, tl_x double, tl_y double, br_x double, br_y double")
    pts = spark.createDataFrame([(10.0, 170.0), (10.0, -170.0)], "latitude double, longitude double")
    assert {r["continent"] for r in assign_zone(pts, box, axes="geographic").collect()} == {"other"}


def test_most_active_airline_keeps_ties(clean):
    assert rows(indicators.most_active_airline(clean), "airline_icao", "count") == [("AAA", 3), ("BBB", 3)]


def test_most_active_airline_per_continent(clean, boxes):
    got = rows(indicators.most_active_airline_per_continent(clean, boxes), "continent", "airline_icao", "count")
    assert got == [("africa", "BBB", 1), ("asia", "AAA", 1), ("europe", "AAA", 2), ("other", "BBB", 2)]


def test_longest_flight(clean):
    got = indicators.longest_flight(clean).collect()
    assert [(r["id"], r["time"]) for r in got] == [("g08", 900)]
    assert got[0]["registration"] == "x"


def test_avg_flight_duration_per_continent(clean, boxes):
    got = dict(rows(indicators.avg_flight_duration_per_continent(clean, boxes), "continent", "average_duration"))
    assert got.keys() == {"africa", "asia", "europe", "other"}
    assert got["africa"] == 600.0 and got["europe"] == 300.0 and got["other"] == 600.0
    assert math.isclose(got["asia"], 1700 / 3)


def test_aircraft_manufacturer(clean):
    assert rows(indicators.aircraft_manufacturer(clean), "aircraft_code", "count") == [("M1", 3)]


def test_top_3_aircraft_models(clean):
    got = rows(indicators.top_3_aircraft_models(clean), "airline_iata", "aircraft_code", "count")
    assert got == [("A1", "M1", 2), ("A1", "M2", 1), ("A1", "M3", 1), ("B1", "M1", 2), ("B1", "M3", 2), ("C1", "M2", 1)]


def test_top_regional_airline(clean, airports):
    got = rows(routes.top_regional_airline(clean, airports), "continent", "airline_icao", "count")
    assert got == [("europe", "AAA", 2), ("northamerica", "BBB", 2)]


def test_longest_route(clean, airports):
    assert rows(routes.longest_route(clean, airports), "id", "distance_km") == [("g03", 9579.955)]


def test_avg_route_length_per_continent(clean, airports):
    got = rows(routes.avg_route_length_per_continent(clean, airports), "continent", "average_km")
    assert got == [("europe", 4270.205), ("northamerica", 4671.44)]


def test_top_manufacturer(spark, clean):
    types = spark.createDataFrame([("M1", "Alpha"), ("M2", "Beta"), ("M3", "Beta"), ("M4", "Gamma")],
                                  "aircraft_code string, manufacturer string")
    assert rows(routes.top_manufacturer(clean, types), "manufacturer", "count") == [("Beta", 4)]


def test_top_models_per_country(spark, clean):
    airlines = spark.createDataFrame([("AAA", "Northland"), ("BBB", "Southland"), ("CCC", "Northland")],
                                     "airline_icao string, country string")
    got = rows(routes.top_models_per_country(clean, airlines), "country", "aircraft_code", "count")
    assert got == [("Northland", "M1", 2), ("Northland", "M2", 2), ("Northland", "M3", 1),
                   ("Southland", "M1", 2), ("Southland", "M3", 2)]


def test_empty_and_all_grounded_inputs(spark, clean, boxes):
    empty = clean.where("false")
    for fn in (indicators.most_active_airline, indicators.longest_flight, indicators.aircraft_manufacturer,
               indicators.top_3_aircraft_models):
        assert fn(empty).count() == 0
    grounded = clean.where(F.col("on_ground") != 0)
    assert indicators.most_active_airline(grounded).count() == 0
    assert indicators.aircraft_manufacturer(grounded).count() == 0
    assert indicators.longest_flight(grounded).count() == 1


def test_repeated_ids_count_each_time(clean):
    doubled = clean.unionByName(clean.where(F.col("id") == "g04"))
    assert rows(indicators.most_active_airline(doubled), "airline_icao", "count") == [("BBB", 4)]


def test_results_do_not_depend_on_partitioning(clean, boxes):
    for n in (1, 3, 7):
        shuffled = clean.repartition(n)
        assert rows(indicators.most_active_airline_per_continent(shuffled, boxes), "continent", "airline_icao", "count") == \
            rows(indicators.most_active_airline_per_continent(clean, boxes), "continent", "airline_icao", "count")
        assert rows(indicators.top_3_aircraft_models(shuffled), "airline_iata", "aircraft_code", "count") == \
            rows(indicators.top_3_aircraft_models(clean), "airline_iata", "aircraft_code", "count")


def test_landed_lines_typed_strictly(spark):
    from aerolake.sources.landed import ingest_landed_json, landed_line_rejects

    # Made-up landed lines: wrong JSON types, a bare NaN, a repeat, and unreadable lines.
    lines = [
        (1, 1, '{"id": 123, "callsign": {"a": 1}, "number": "N1", "latitude": NaN, "longitude": "2.5", '
               '"altitude": "5", "ground_speed": 12.5, "heading": 7, "extra": {"id": "nested"}}'),
        (1, 2, '{"id": "ab", "callsign": "x y ", "latitude": 1, "longitude": 2.5, "altitude": 7}'),
        (1, 2, '{"id": "ab", "callsign": "x y ", "latitude": 1, "longitude": 2.5, "altitude": 7}'),
        (1, 3, '[{"id": "ab"}]'),
        (1, 4, '{"id": "trunc'),
        (1, 5, '   '),
        (1, 6, '<html>502</html>'),
    ]
    df = spark.createDataFrame(lines, "snapshot_id long, line_no long, line string")
    got = {r["line_no"]: r for r in ingest_landed_json(df).collect()}
    assert sorted(got) == [1, 2]
    one = got[1]
    assert one["id"] is None and one["callsign"] is None and one["number"] == "N1"
    assert math.isnan(one["latitude"]) and one["longitude"] is None
    assert one["altitude"] is None and one["ground_speed"] is None and one["heading"] == 7
    two = got[2]
    assert (two["id"], two["callsign"], two["latitude"], two["longitude"], two["altitude"]) == ("ab", "x y ", 1.0, 2.5, 7)
    reasons = {r["reason"]: r["lines"] for r in landed_line_rejects(df).collect()}
    assert reasons == {"not_object": 1, "not_json": 2, "empty": 1}


def test_project_flights_narrows_and_casts(spark):
    from aerolake.operators.cleaning import project_flights

    # Made-up wide record with an extra column and a mistyped altitude.
    df = spark.createDataFrame([("f1", "12x", "7", 1.5, "extra")], "id string, altitude string, on_ground string, latitude double, other string")
    row = project_flights(df).first()
    assert list(row.asDict()) == list(SERVICE_FIELDS)
    assert (row["id"], row["altitude"], row["on_ground"], row["latitude"], row["callsign"]) == ("f1", None, 7, 1.5, None)


def test_read_flights_from_landed_files(spark, tmp_path):
    from aerolake.sources.landed import read_flights
    from aerolake.sources.zones import read_zones

    # Made-up landed file: one good record, one truncated line, one array.
    (tmp_path / "snap.jsonl").write_text('{"id": "a1", "altitude": 10, "latitude": NaN}\n{"id": "tr\n[1, 2]\n')
    good, bad = read_flights(spark, str(tmp_path / "snap.jsonl"))
    rows = good.collect()
    assert [(r["id"], r["altitude"]) for r in rows] == [("a1", 10)] and math.isnan(rows[0]["latitude"])
    assert sorted(r["reason"] for r in bad.collect()) == ["not_json", "not_object"]
    # Made-up zone document whose names are deliberately not in alphabetical order.
    (tmp_path / "zones.json").write_text('{"zeta": {"tl_x": 1, "tl_y": 2, "br_x": 3, "br_y": 0.5, "note": null},\n "alpha": {"tl_x": -1, "tl_y": 1, "br_x": 0, "br_y": 0}}')
    boxes = [(r["priority"], r["zone"], r["br_y"]) for r in read_zones(spark, str(tmp_path / "zones.json")).collect()]
    assert sorted(boxes) == [(0, "zeta", 0.5), (1, "alpha", 0.0)]


def test_longest_flight_handles_extreme_times(spark):
    rows = [_row(("e1", 1, 1, 0, "A", "A1", "M", -(2**63), "O", "D", {})),
            _row(("e2", 1, 1, 0, "A", "A1", "M", -(2**63), "O", "D", {}))]
    got = indicators.longest_flight(spark.createDataFrame(rows, SNAPSHOT_FLIGHT_SCHEMA)).collect()
    assert [(r["id"], r["time"]) for r in got] == [("e1", -(2**63))]
