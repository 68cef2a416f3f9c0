"""Per-snapshot traffic breakdowns: grid cells, altitude bands, flight phases,
zone shares and roll-ups. All are grouped aggregations with map-side combine;
shares divide by a window total over the already aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions.geo import in_valid_range
from aerolake.operators.cleaning import airborne
from aerolake.operators.zoning import assign_zone
from aerolake.sql import with_views, zone_of


def grid_density(clean: DataFrame) -> DataFrame:
    """Per snapshot and one-degree cell: airborne reports and distinct flights."""
    rows = airborne(clean).where(in_valid_range())
    return rows.groupBy(
        "snapshot_id",
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("flights"))


def altitude_band_distribution(clean: DataFrame, boxes: DataFrame, band_ft: int = 5000) -> DataFrame:
    """Per snapshot, geographic zone and altitude band: airborne reports."""
    zoned = assign_zone(airborne(clean).select("snapshot_id", "latitude", "longitude", "altitude"), boxes, axes="geographic")
    # try_multiply: a band below the bigint range (absurd altitudes) becomes null
    # instead of failing the job.
    band = F.try_multiply(F.floor(F.col("altitude") / band_ft), F.lit(band_ft)).cast("bigint")
    return zoned.groupBy("snapshot_id", "continent", band.alias("band_ft")).agg(F.count(F.lit(1)).alias("rows"))


def flight_phase(climb_fpm: int = 256):
    """ground / climb / descent / level from on_ground and vertical speed."""
    vs = F.col("vertical_speed")
    return (
        F.when(F.col("on_ground") == 1, "ground")
        .when((F.col("on_ground") == 0) & (vs > climb_fpm), "climb")
        .when((F.col("on_ground") == 0) & (vs < -climb_fpm), "descent")
        .when(F.col("on_ground") == 0, "level")
        .otherwise("unknown")
    )


def flight_phase_counts(clean: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per snapshot, geographic zone and phase of flight: reports."""
    zoned = assign_zone(
        clean.select("snapshot_id", "latitude", "longitude", "on_ground", "vertical_speed"), boxes, axes="geographic"
    )
    return zoned.groupBy("snapshot_id", "continent", flight_phase().alias("phase")).agg(F.count(F.lit(1)).alias("rows"))


def traffic_rollup(clean: DataFrame, boxes: DataFrame) -> DataFrame:
    """Airborne reports per snapshot at four levels: zone x airline x model, zone x
    airline, zone, and the snapshot total; ``level`` counts rolled-up columns."""
    zoned = assign_zone(
        airborne(clean).select("snapshot_id", "latitude", "longitude", "airline_icao", "aircraft_code"), boxes
    )
    sets = [
        ["snapshot_id", "continent", "airline_icao", "aircraft_code"],
        ["snapshot_id", "continent", "airline_icao"],
        ["snapshot_id", "continent"],
        ["snapshot_id"],
    ]
    cols = ["snapshot_id", "continent", "airline_icao", "aircraft_code"]
    counts = zoned.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupingSets(sets, *cols).agg(
        F.bit_count(F.grouping_id(*cols)).cast("int").alias("level"), F.sum("n").alias("rows")
    ).select("snapshot_id", "level", "continent", "airline_icao", "aircraft_code", "rows")


def _share(counts: DataFrame, group: list[str]) -> DataFrame:
    total = F.sum("rows").over(Window.partitionBy(*group))
    return counts.withColumn("share", F.col("rows") / total)


def airline_zone_share(clean: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per snapshot and zone (as coded): each airline's share of airborne reports."""
    zoned = assign_zone(airborne(clean).select("snapshot_id", "latitude", "longitude", "airline_icao"), boxes)
    counts = zoned.groupBy("snapshot_id", "continent", "airline_icao").agg(F.count(F.lit(1)).alias("rows"))
    return _share(counts, ["snapshot_id", "continent"])


def manufacturer_share_per_zone(clean: DataFrame, boxes: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Per snapshot and geographic zone: airborne reports by manufacturer (unknown
    models and missing manufacturers form the null group) and their share."""
    types = aircraft_types.select("aircraft_code", "manufacturer")
    rows = airborne(clean).select("snapshot_id", "latitude", "longitude", "aircraft_code").join(types, "aircraft_code", "left")
    zoned = assign_zone(rows, boxes, axes="geographic")
    counts = zoned.groupBy("snapshot_id", "continent", "manufacturer").agg(F.count(F.lit(1)).alias("rows"))
    return _share(counts, ["snapshot_id", "continent"])


def country_traffic(clean: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per snapshot and airline country: airborne reports and active airlines
    (unknown airlines and missing countries form the null country)."""
    countries = airlines.select("airline_icao", "country")
    rows = airborne(clean).select("snapshot_id", "airline_icao").join(countries, "airline_icao", "left")
    return rows.groupBy("snapshot_id", "country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("airline_icao").alias("airlines")
    )


_AIRBORNE_VALID = "on_ground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180"

GRID_DENSITY_SQL = with_views(
    f"""
SELECT snapshot_id, CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS rows, count(DISTINCT id) AS flights
FROM clean_flights WHERE {_AIRBORNE_VALID} GROUP BY 1, 2, 3
""",
    "clean_flights",
)

ALTITUDE_BAND_DISTRIBUTION_SQL = with_views(
    f"""
SELECT snapshot_id, {zone_of('longitude', 'latitude')} AS continent,
       CAST(floor(altitude / 5000) * 5000 AS BIGINT) AS band_ft, count(*) AS rows
FROM clean_flights WHERE on_ground = 0 GROUP BY 1, 2, 3
""",
    "clean_flights",
    "latest_zone_boxes",
)

FLIGHT_PHASE_COUNTS_SQL = with_views(
    f"""
SELECT snapshot_id, {zone_of('longitude', 'latitude')} AS continent,
       CASE WHEN on_ground = 1 THEN 'ground'
            WHEN on_ground = 0 AND vertical_speed > 256 THEN 'climb'
            WHEN on_ground = 0 AND vertical_speed < -256 THEN 'descent'
            WHEN on_ground = 0 THEN 'level' ELSE 'unknown' END AS phase,
       count(*) AS rows
FROM clean_flights GROUP BY 1, 2, 3
""",
    "clean_flights",
    "latest_zone_boxes",
)

TRAFFIC_ROLLUP_SQL = with_views(
    f"""
SELECT snapshot_id, CAST(bit_count(grouping(continent, airline_icao, aircraft_code)) AS INTEGER) AS level,
       continent, airline_icao, aircraft_code, count(*) AS rows
FROM (SELECT snapshot_id, {zone_of('latitude', 'longitude')} AS continent, airline_icao, aircraft_code
      FROM clean_flights WHERE on_ground = 0)
GROUP BY GROUPING SETS ((snapshot_id, continent, airline_icao, aircraft_code), (snapshot_id, continent, airline_icao),
                        (snapshot_id, continent), (snapshot_id))
""",
    "clean_flights",
    "latest_zone_boxes",
)

AIRLINE_ZONE_SHARE_SQL = with_views(
    f"""
SELECT *, rows / sum(rows) OVER (PARTITION BY snapshot_id, continent) AS share FROM (
  SELECT snapshot_id, {zone_of('latitude', 'longitude')} AS continent, airline_icao, count(*) AS rows
  FROM clean_flights WHERE on_ground = 0 GROUP BY 1, 2, 3)
""",
    "clean_flights",
    "latest_zone_boxes",
)

MANUFACTURER_SHARE_PER_ZONE_SQL = with_views(
    f"""
SELECT *, rows / sum(rows) OVER (PARTITION BY snapshot_id, continent) AS share FROM (
  SELECT snapshot_id, {zone_of('longitude', 'latitude')} AS continent, t.manufacturer, count(*) AS rows
  FROM clean_flights c LEFT JOIN aircraft_types t USING (aircraft_code) WHERE on_ground = 0 GROUP BY 1, 2, 3)
""",
    "clean_flights",
    "latest_zone_boxes",
)

COUNTRY_TRAFFIC_SQL = with_views(
    """
SELECT snapshot_id, a.country, count(*) AS rows, count(DISTINCT c.airline_icao) AS airlines
FROM clean_flights c LEFT JOIN airlines a USING (airline_icao) WHERE on_ground = 0 GROUP BY 1, 2
""",
    "clean_flights",
)
