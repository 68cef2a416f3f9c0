"""Model queries: fixed-point k-means, held-out accuracy for the classifier,
imputation and destination prediction."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.operators.cleaning import airborne
from aerolake.plans import learning
from aerolake.sources.flights import silver_rows
from aerolake.sources.tables import FlightTables
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_kmeans_centres_are_stable(spark, scale):
    t = FlightTables(spark, data_dir(scale))
    pts = [
        (r[0], r[1])
        for r in airborne(silver_rows(t)).where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
        .select("latitude", "longitude").collect()
    ]
    got = sorted(jobs.position_clusters_kmeans(spark, data_dir(scale)).collect())
    assert [r["cluster"] for r in got] == list(range(8))
    assert sum(r["points"] for r in got) == len(pts)
    centres = [(r["center_lat"], r["center_lon"]) for r in got]
    members = {i: [] for i in range(8)}
    for p in pts:
        d = [(p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 for c in centres]
        best = min(d)
        members[d.index(best)].append(p)
    for i, r in enumerate(got):
        if members[i]:
            assert abs(sum(p[0] for p in members[i]) / len(members[i]) - r["center_lat"]) < 1e-6
            assert abs(sum(p[1] for p in members[i]) / len(members[i]) - r["center_lon"]) < 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_classifier_held_out_accuracy(spark, scale):
    rows = jobs.on_ground_classifier(spark, data_dir(scale)).collect()
    assert rows
    assert all(r["id"][-1].lower() == "0" for r in rows)
    accuracy = sum(r["predicted"] == r["on_ground"] for r in rows) / len(rows)
    assert accuracy >= 0.98


@pytest.mark.parametrize("scale", SCALES)
def test_imputation_held_out_accuracy(spark, scale):
    t = FlightTables(spark, data_dir(scale))
    clean = silver_rows(t).join(t.aircraft_types.select("aircraft_code"), "aircraft_code", "left_semi")
    hidden = (F.col("time") % 2) == 1
    model = learning.aircraft_code_model(clean.where(~hidden), t.aircraft_types)
    got = learning.impute_aircraft_codes(clean.where(hidden), model).select("aircraft_code", "imputed_code").collect()
    assert got
    accuracy = sum(r[0] == r[1] for r in got) / len(got)
    majority = Counter(r[0] for r in clean.where(~hidden).select("aircraft_code").collect()).most_common(1)[0][0]
    baseline = sum(r[0] == majority for r in got) / len(got)
    assert accuracy > max(0.5, 2 * baseline)


def test_imputation_uses_speed_altitude_and_airline(spark):
    # Made-up reports: slow and low means AT7; fast and high A320 at airline A, B738 at airline B.
    schema = "snapshot_id long, time long, id string, registration string, icao_24bit string, callsign string, airline_icao string, ground_speed long, altitude long, latitude double, longitude double, aircraft_code string"
    kinds = [("A", 450, 36000, "A320"), ("B", 450, 36000, "B738"), ("B", 450, 36000, "B738"), ("C", 260, 17000, "AT7")]
    rows = [(1, i, f"f{i}", f"r{i}", f"t{i}", f"c{i}", a, speed, up, 1.0, 2.0, code) for i, (a, speed, up, code) in enumerate(kinds * 5)]
    types = spark.createDataFrame([("A320",), ("B738",), ("AT7",)], "aircraft_code string")
    targets = [(2, 0, None, "N/A", "", None, *want[:3], 1.0, 2.0, None) for want in (*kinds, ("D", 455, 36500), ("D", 255, 16000), ("D", None, None))]
    got = learning.impute_aircraft_codes(
        spark.createDataFrame(targets, schema), learning.aircraft_code_model(spark.createDataFrame(rows, schema), types)
    ).select("airline_icao", "ground_speed", "imputed_code", "method").distinct().collect()
    assert {tuple(r) for r in got} == {
        ("A", 450, "A320", "airline_profile"), ("B", 450, "B738", "airline_profile"), ("C", 260, "AT7", "airline_profile"),
        ("D", 455, "B738", "profile"), ("D", 255, "AT7", "profile"), ("D", None, "B738", "overall"),
    }


def test_destinations_follow_routes_and_course(spark):
    # Made-up flights from X at (0, 0): airline A mostly flies east to Y, sometimes north to N; B flies to Z.
    rows = [(a, a + "1", "X", dst) for a, dst, n in (("A", "Y", 5), ("A", "N", 3), ("B", "Z", 4)) for _ in range(n)]
    history = spark.createDataFrame(rows, "airline_icao string, number string, origin_airport_iata string, destination_airport_iata string")
    airports = spark.createDataFrame([("Y", 0.0, 30.0), ("N", 40.0, 0.0), ("Z", -30.0, 0.0), ("?", None, None)], "iata string, latitude double, longitude double")
    targets = [("east", "A", "A2", "X", 90, 0), ("north", "A", "A2", "X", 5, 0), ("taxiing", "A", "A2", "X", 5, 1),
               ("number", "B", "B1", "X", 90, 0), ("other", "C", "C1", "X", 178, 0), ("unknown", "C", "C1", "Q", 5, 0)]
    reports = spark.createDataFrame([(*t, 0.0, 0.0) for t in targets], "id string, airline_icao string, number string, origin_airport_iata string, heading long, on_ground long, latitude double, longitude double")
    found = learning.predict_destinations(reports, learning.destination_model(history, airports)).collect()
    assert {r["id"]: (r["predicted_destination"], r["method"]) for r in found} == {
        "east": ("Y", "airline_origin"), "north": ("N", "airline_origin"), "taxiing": ("Y", "airline_origin"),
        "number": ("Z", "number"), "other": ("Z", "origin"), "unknown": ("Y", "overall"),
    }


def test_flight_numbers_are_looked_up_not_weighed(spark):
    # Made-up flights: A1 leaves X for Y and N equally often, and its course is no help.
    history = spark.createDataFrame([("A", "A1", "X", to) for to in ("Y", "N", "N", "Y")], "airline_icao string, number string, origin_airport_iata string, destination_airport_iata string")
    airports = spark.createDataFrame([("Y", 0.0, 30.0), ("N", 40.0, 0.0)], "iata string, latitude double, longitude double")
    model = learning.destination_model(history, airports)
    assert [tuple(r) for r in model["number"].select("airline_icao", "number", "origin_airport_iata", "usual").collect()] == [("A", "A1", "X", "N")]
    reports = spark.createDataFrame([("A", "A1", "X", 90, 0, 0.0, 0.0)], "airline_icao string, number string, origin_airport_iata string, heading long, on_ground long, latitude double, longitude double")
    found = learning.predict_destinations(reports, model).first()
    assert (found["predicted_destination"], found["method"]) == ("N", "number")


def test_destinations_of_all_flights_beat_the_usual_one(spark):
    folder = data_dir("sf0.01")
    rows = jobs.destination_prediction(spark, folder).collect()
    flights = silver_rows(FlightTables(spark, folder)).select("id").distinct().count()
    assert len(rows) == flights and all(r["predicted_destination"] for r in rows)
    right = sum(r["predicted_destination"] == r["actual_destination"] for r in rows)
    assert right > 3 * Counter(r["actual_destination"] for r in rows).most_common(1)[0][1]


def test_every_airborne_report_has_an_altitude_score(spark):
    folder = data_dir("odd")
    clean = silver_rows(FlightTables(spark, folder))
    assert jobs.altitude_anomaly_scores(spark, folder).where("score is not null").count() == clean.where("on_ground = 0").count()
