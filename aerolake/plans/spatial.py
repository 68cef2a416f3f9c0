"""Distance queries between reports and airports, and between reports.

Neither uses a cross join. Report-to-airport queries cut the globe into cells of
``cell_deg`` degrees; for every cell that holds a report, the airports that can
matter are chosen once with the triangle inequality (a candidate's distance from
the cell centre, minus the cell's radius, must not exceed the bound), so each report
compares itself with a handful of airports. Report-to-report proximity maps reports
to cubes in 3-D (the Earth-centred frame) and joins each report's home cube with the
neighbours' copies, which finds every close pair exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import haversine_from_radians, haversine_km, in_valid_range, radian_fields
from aerolake.operators.cleaning import airborne, grounded
from aerolake.schema import EARTH_RADIUS_KM
from aerolake.sinks.interim import settled
from aerolake.sql import haversine_sql, with_views


def _airport_points(airports: DataFrame) -> Column:
    """All airports with coordinates as one array (scalar subquery)."""
    pts = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    entry = F.struct("iata", "latitude", "longitude", *radian_fields("latitude", "longitude"))
    return pts.select(F.sort_array(F.collect_list(entry))).scalar()


def _to_airport(lat: Column, lon: Column, a: Column) -> Column:
    """Distance from a point to an airport entry, using the entry's radians."""
    phi = F.radians(lat)
    return haversine_from_radians(phi, F.radians(lon), F.cos(phi), a["phi"], a["lam"], a["cos_phi"])


def _cell_of(cell_deg: float) -> list[Column]:
    rows = int(round(180 / cell_deg))
    cols = int(round(360 / cell_deg))
    lat_cell = F.least(F.floor((F.col("latitude") + 90) / cell_deg), F.lit(rows - 1)).cast("int")
    lon_cell = F.least(F.floor((F.col("longitude") + 180) / cell_deg), F.lit(cols - 1)).cast("int")
    return [lat_cell.alias("cell_lat"), lon_cell.alias("cell_lon")]


def _cell_geometry(cells: DataFrame, cell_deg: float) -> DataFrame:
    """Centre of each cell and a bound on the distance from it to any point inside
    (the farthest corner, plus a margin for rounding).

    The cells (at most 180 x 360 / cell_deg^2) are spread over all cores with an
    explicit repartition, which adaptive execution does not coalesce, because each
    cell scans every airport once."""
    cells = cells.repartition(cells.sparkSession.sparkContext.defaultParallelism)
    lat0 = F.col("cell_lat") * cell_deg - 90
    lon0 = F.col("cell_lon") * cell_deg - 180
    c_lat, c_lon = lat0 + cell_deg / 2, lon0 + cell_deg / 2
    corner = F.greatest(haversine_km(c_lat, c_lon, lat0, lon0), haversine_km(c_lat, c_lon, lat0 + cell_deg, lon0))
    return cells.select(
        "cell_lat", "cell_lon", c_lat.alias("c_lat"), c_lon.alias("c_lon"), (corner * 1.01 + 0.01).alias("reach")
    )


def _from_centre(a: Column) -> Column:
    return _to_airport(F.col("c_lat"), F.col("c_lon"), a)


def _nearest_candidates(cells: DataFrame, airports: DataFrame, cell_deg: float) -> DataFrame:
    """Per cell, the airports that can be nearest to some point of the cell."""
    geo = _cell_geometry(cells, cell_deg).withColumn("_airports", _airport_points(airports))
    bound = F.array_min(F.transform("_airports", lambda a: _from_centre(a) + F.col("reach")))
    # The generator keeps Catalyst from inlining the bound into the filter's lambda.
    bounded = geo.select("*", F.explode(F.array(bound)).alias("_bound"))
    return bounded.select(
        "cell_lat", "cell_lon",
        F.filter("_airports", lambda a: _from_centre(a) - F.col("reach") <= F.col("_bound")).alias("candidates"),
    )


def _within_candidates(cells: DataFrame, airports: DataFrame, cell_deg: float, radius_km: float) -> DataFrame:
    """Per cell, the airports within ``radius_km`` of some point of the cell."""
    geo = _cell_geometry(cells, cell_deg).withColumn("_airports", _airport_points(airports))
    # No filter on the result: it would only reference the cell columns, and Catalyst
    # would push it below the distinct cells down to every row. An empty candidate
    # list simply explodes to nothing.
    return geo.select(
        "cell_lat", "cell_lon", F.filter("_airports", lambda a: _from_centre(a) - F.col("reach") <= radius_km).alias("candidates")
    )


def nearest_airport_for_grounded(clean: DataFrame, airports: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """For every grounded clean report on the globe, the nearest airport with
    coordinates and its great-circle distance (ties: smallest iata)."""
    rows = grounded(clean).where(in_valid_range()).select("snapshot_id", "id", "time", "latitude", "longitude", *_cell_of(cell_deg))
    cells = rows.select("cell_lat", "cell_lon").distinct()
    cand = settled(_nearest_candidates(cells, airports, cell_deg), "nearest-airports")
    joined = rows.join(cand, ["cell_lat", "cell_lon"])
    best = F.array_min(
        F.transform(
            "candidates",
            lambda a: F.struct(
                _to_airport(F.col("latitude"), F.col("longitude"), a).alias("distance_km"),
                a["iata"].alias("iata"),
            ),
        )
    )
    return joined.select("snapshot_id", "id", "time", F.inline(F.array(best))).select(
        "snapshot_id", "id", "time", "iata", "distance_km"
    )


def airport_movements(clean: DataFrame, airports: DataFrame, radius_km: float = 10.0, cell_deg: float = 1.0) -> DataFrame:
    """Per snapshot and airport, distinct grounded flights within ``radius_km``; a
    report near two airports counts for both."""
    rows = grounded(clean).where(in_valid_range()).select("snapshot_id", "id", "latitude", "longitude", *_cell_of(cell_deg))
    cells = rows.select("cell_lat", "cell_lon").distinct()
    cand = settled(_within_candidates(cells, airports, cell_deg, radius_km), "airports-in-reach")
    near = F.filter(
        "candidates",
        lambda a: _to_airport(F.col("latitude"), F.col("longitude"), a) <= radius_km,
    )
    hits = rows.join(cand, ["cell_lat", "cell_lon"]).select("snapshot_id", "id", F.explode(near).alias("a"))
    return hits.groupBy("snapshot_id", F.col("a.iata").alias("iata")).agg(F.count_distinct("id").alias("flights"))


def _xyz() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    r = F.lit(EARTH_RADIUS_KM)
    return [
        (r * F.cos(lat) * F.cos(lon)).alias("x"),
        (r * F.cos(lat) * F.sin(lon)).alias("y"),
        (r * F.sin(lat)).alias("z"),
    ]


def proximity_conflicts(
    clean: DataFrame, max_km: float = 9.26, max_alt_diff: int = 1000, cube_factor: float = 4.0
) -> DataFrame:
    """Per snapshot, pairs of airborne flights (id_a < id_b) with two reports closer
    than ``max_km`` and ``max_alt_diff`` feet; the closest such report pair is given.

    The chord between two points is never longer than their arc, so a close pair
    lies within ``max_km`` in 3-D. Each report stays in its home cube (side
    ``cube_factor * max_km``) on one side of the join and is copied into every cube
    its ``max_km`` box touches (3.4 on average, at most 8) on the other side. Altitude
    bands work the same way, so traffic far above or below is never paired."""
    side = cube_factor * max_km
    pts = airborne(clean).where(in_valid_range()).select("snapshot_id", "id", "latitude", "longitude", "altitude", *_xyz())
    height = F.col("altitude").cast("double")
    home = pts.select(
        "snapshot_id", "id", "latitude", "longitude", "altitude",
        *[F.floor(F.col(a) / side).cast("long").alias(f"c{a}") for a in "xyz"],
        F.floor(height / (cube_factor * max_alt_diff)).cast("long").alias("band"),
    )

    def span(value: Column, reach: float) -> Column:
        return F.sequence(*[F.floor((value + r) / (cube_factor * reach)).cast("long") for r in (-reach, reach)])

    copies = (
        pts.select("snapshot_id", "id", "latitude", "longitude", "altitude", "x", "y", "z")
        .withColumn("cx", F.explode(span(F.col("x"), max_km)))
        .withColumn("cy", F.explode(span(F.col("y"), max_km)))
        .withColumn("cz", F.explode(span(F.col("z"), max_km)))
        .withColumn("band", F.explode(span(height, max_alt_diff)))
        .drop("x", "y", "z")
    )
    a = home.alias("a")
    b = copies.alias("b")
    pairs = a.join(
        b,
        (F.col("a.snapshot_id") == F.col("b.snapshot_id"))
        & (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")) & (F.col("a.cz") == F.col("b.cz"))
        & (F.col("a.band") == F.col("b.band"))
        & (F.col("a.id") < F.col("b.id")),
    )
    d = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    alt = F.abs(F.try_subtract(F.col("a.altitude"), F.col("b.altitude")))
    close = pairs.select(
        F.col("a.snapshot_id").alias("snapshot_id"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        d.alias("distance_km"), alt.alias("altitude_diff"),
    ).where((F.col("distance_km") < max_km) & (F.col("altitude_diff") < max_alt_diff))
    best = F.min(F.struct("distance_km", "altitude_diff"))
    return close.groupBy("snapshot_id", "id_a", "id_b").agg(best.alias("m")).select(
        "snapshot_id", "id_a", "id_b", "m.distance_km", "m.altitude_diff"
    )



# Reference SQL (DuckDB): brute force over every airport or every pair, for checking.
_GROUNDED = "SELECT * FROM clean_flights WHERE on_ground = 1 AND abs(latitude) <= 90 AND abs(longitude) <= 180"
_AIRPORTS = "SELECT iata, latitude AS a_lat, longitude AS a_lon FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

NEAREST_AIRPORT_FOR_GROUNDED_SQL = with_views(
    f"""
SELECT snapshot_id, id, time, min_by(iata, (d, iata)) AS iata, min(d) AS distance_km FROM (
  SELECT g.*, row_number() OVER () AS rid FROM ({_GROUNDED}) g) g
CROSS JOIN LATERAL (SELECT iata, {haversine_sql('g.latitude', 'g.longitude', 'a_lat', 'a_lon')} AS d FROM ({_AIRPORTS}))
GROUP BY rid, snapshot_id, id, time
""",
    "clean_flights",
)

AIRPORT_MOVEMENTS_SQL = with_views(
    f"""
SELECT snapshot_id, iata, count(DISTINCT id) AS flights
FROM ({_GROUNDED}) g JOIN ({_AIRPORTS}) a ON {haversine_sql('g.latitude', 'g.longitude', 'a_lat', 'a_lon')} <= 10
GROUP BY 1, 2
""",
    "clean_flights",
)

PROXIMITY_CONFLICTS_SQL = with_views(
    f"""
WITH p AS (SELECT * FROM clean_flights WHERE on_ground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180),
c AS (SELECT a.snapshot_id, a.id AS id_a, b.id AS id_b,
             {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km,
             abs(a.altitude - b.altitude) AS altitude_diff
      FROM p a JOIN p b ON a.snapshot_id = b.snapshot_id AND a.id < b.id AND abs(a.altitude - b.altitude) < 1000
        AND abs(a.latitude - b.latitude) < 0.1)
SELECT snapshot_id, id_a, id_b, min(distance_km) AS distance_km,
       min_by(altitude_diff, (distance_km, altitude_diff)) AS altitude_diff
FROM c WHERE distance_km < 9.26 GROUP BY 1, 2, 3
""",
    "clean_flights",
)
