"""Distance queries against brute-force reference SQL."""

from __future__ import annotations

import pytest

from aerolake import jobs
from aerolake.plans import spatial
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "nearest_airport_for_grounded": (jobs.nearest_airport_for_grounded, spatial.NEAREST_AIRPORT_FOR_GROUNDED_SQL),
    "airport_movements": (jobs.airport_movements, spatial.AIRPORT_MOVEMENTS_SQL),
    "proximity_conflicts": (jobs.proximity_conflicts, spatial.PROXIMITY_CONFLICTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_brute_force(spark, duck_cache, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    result = job(spark, folder)
    cols = result.columns
    expected = duck_cache(folder).execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    assert_same_rows(result, expected, cols, digits=6)


def test_proximity_finds_close_pairs_across_cube_edges(spark):
    # Made-up airborne reports: pairs straddling the antimeridian, a pole and the equator.
    rows = [
        (1, "a", 0.0, 179.99, 30000), (1, "b", 0.0, -179.99, 30500),
        (1, "c", 89.99, 0.0, 10000), (1, "d", 89.99, 180.0, 10100),
        (1, "e", 0.001, 20.0, 5000), (1, "f", -0.001, 20.0, 5999),
        (1, "g", 10.0, 10.0, 5000), (1, "h", 10.0, 10.2, 5000),
    ]
    df = spark.createDataFrame(rows, "snapshot_id long, id string, latitude double, longitude double, altitude long")
    df = df.withColumn("on_ground", df["snapshot_id"] * 0)
    got = {(r["id_a"], r["id_b"]) for r in spatial.proximity_conflicts(df).collect()}
    assert got == {("a", "b"), ("c", "d"), ("e", "f")}
