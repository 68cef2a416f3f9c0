"""Approximate summaries with bounded error, and per-group sampling.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summaries behind
``percentile_approx`` are mergeable, so both run as partial aggregates on the map
side and shuffle only fixed-size sketches per group, however hot the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.operators.cleaning import airborne
from aerolake.operators.zoning import assign_zone


def approx_distinct_aircraft_per_airline(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline, estimated distinct registrations and flight ids (relative
    standard deviation ``rsd``)."""
    return clean.groupBy("airline_icao").agg(
        F.approx_count_distinct("registration", rsd).alias("registrations"),
        F.approx_count_distinct("id", rsd).alias("flights"),
    )


def approx_altitude_quantiles_per_zone(clean: DataFrame, boxes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per snapshot and geographic zone, estimated 50th, 90th and 99th percentile
    altitude of airborne reports; rank error is at most n / ``accuracy``."""
    zoned = assign_zone(airborne(clean).select("snapshot_id", "latitude", "longitude", "altitude"), boxes, axes="geographic")
    q = F.percentile_approx("altitude", [0.5, 0.9, 0.99], accuracy)
    return zoned.groupBy("snapshot_id", "continent").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "snapshot_id", "continent", "rows",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_heavy_routes(clean: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Origin-destination pairs carrying at least ``min_share`` of all clean rows.

    Pairs are few (bounded by airports squared), so the per-pair counts are exact
    partial aggregates and the threshold is applied against the total, which comes
    in as a scalar subquery; the estimate error is therefore zero."""
    total = clean.agg(F.count(F.lit(1))).scalar()
    pairs = clean.groupBy(
        F.col("origin_airport_iata").alias("origin"), F.col("destination_airport_iata").alias("destination")
    ).agg(F.count(F.lit(1)).alias("est_rows"))
    return pairs.where(F.col("est_rows") >= F.lit(min_share) * total)


SAMPLE_COLUMNS = ("snapshot_id", "airline_icao", "id", "time", "latitude", "longitude", "altitude", "on_ground")


def sample_reports_per_airline(clean: DataFrame, n: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``n`` clean rows per airline, drawn uniformly without replacement.

    Every row gets a random key and the ``n`` smallest keys of each airline are
    kept; Spark applies that per-group limit inside each task before the shuffle, so
    a hot airline sends at most ``n`` rows per task."""
    keyed = clean.select(*SAMPLE_COLUMNS).withColumn("_key", F.rand(seed))
    w = Window.partitionBy("airline_icao").orderBy("_key")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select(*SAMPLE_COLUMNS)
