"""Models over clean reports: clustering, classification, imputation, prediction
and anomaly scores.

Training uses Spark ML's distributed estimators; the rule-based models (imputation,
destination prediction, anomaly scores) are grouped aggregations joined back to the
rows, so every step is a Spark job over the full tables.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import bearing_from_radians, in_valid_range
from aerolake.operators.cleaning import airborne, is_sentinel
from aerolake.operators.relational import top_one_per_group
from aerolake.plans.traffic import flight_phase
from aerolake.session import shared_dir
from aerolake.sinks.interim import settled
from aerolake.sql import with_views


# --- clustering -------------------------------------------------------------------------


def position_clusters_kmeans(clean: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means on (latitude, longitude) of airborne reports: per cluster, its centre (the
    mean of its points) and size. After the library's fit, points are assigned and
    centres averaged again until no centre moves, however many steps that takes."""
    spark = clean.sparkSession
    shared_dir(spark)
    pts = airborne(clean).where(in_valid_range()).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="n").fit(features)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while True:
        distance = [
            F.struct((F.pow(F.col("latitude") - lat, 2) + F.pow(F.col("longitude") - lon, 2)).alias("d"), F.lit(i).alias("cluster"))
            for i, (lat, lon) in enumerate(centers)
        ]
        nearest = (F.least(*distance) if len(distance) > 1 else distance[0])["cluster"]
        means = pts.groupBy(nearest.alias("cluster")).agg(
            (F.sum(F.col("latitude") * F.col("n")) / F.sum("n")).alias("lat"),
            (F.sum(F.col("longitude") * F.col("n")) / F.sum("n")).alias("lon"),
            F.sum("n").alias("points"),
        )
        found = {r["cluster"]: r for r in means.collect()}
        moved = [(found[i]["lat"], found[i]["lon"]) if i in found else c for i, c in enumerate(centers)]
        # Sums over many tasks differ in their last digits from run to run.
        if all(abs(x - y) <= 1e-9 for old, new in zip(centers, moved) for x, y in zip(old, new)):
            break
        centers = moved
    return spark.createDataFrame(
        [(i, lat, lon, found[i]["points"] if i in found else 0) for i, (lat, lon) in enumerate(moved)],
        "cluster int, center_lat double, center_lon double, points bigint",
    )


# --- classification ---------------------------------------------------------------------

CLASSIFIER_FEATURES = ("altitude", "ground_speed", "vertical_speed")


def held_out(id_col: Column) -> Column:
    """Reports whose flight id ends in hex digit 0 are kept out of training."""
    return F.lower(F.substring(id_col, -1, 1)) == "0"


def on_ground_classifier(clean: DataFrame, max_depth: int = 6) -> DataFrame:
    """Decision tree on altitude and speeds, trained on reports with on_ground 0 or
    1 outside the held-out ids, scoring every held-out report."""
    examples = clean.where(F.col("on_ground").isin(0, 1)).select(
        "snapshot_id", "id", "time", "on_ground", *CLASSIFIER_FEATURES
    )
    assembler = VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="features")
    train = assembler.transform(examples.where(~held_out(F.col("id")))).withColumn("label", F.col("on_ground").cast("double"))
    tree = DecisionTreeClassifier(maxDepth=max_depth, labelCol="label", featuresCol="features", seed=11).fit(train)
    scored = tree.transform(assembler.transform(examples.where(held_out(F.col("id")))))
    return scored.select("snapshot_id", "id", "time", "on_ground", F.col("prediction").cast("bigint").alias("predicted"))


# --- anomaly scores ---------------------------------------------------------------------


def altitude_anomaly_scores(clean: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Per airborne report, how unusual its altitude and vertical speed are for its
    model and phase of flight: z-scores against that group's mean and population
    deviation, combined as their Euclidean norm. Reports of unknown models are compared
    with each other; a deviation of zero contributes nothing."""
    known = aircraft_types.select("aircraft_code", F.col("aircraft_code").alias("model"))
    rows = airborne(clean).join(known, "aircraft_code", "left").select(
        "snapshot_id", "id", "time", "aircraft_code", "altitude", "vertical_speed", flight_phase().alias("phase"),
        F.coalesce("model", F.lit("")).alias("model"),
    )
    stats = rows.groupBy("model", "phase").agg(
        F.avg("altitude").alias("alt_mean"), F.stddev_pop("altitude").alias("alt_sd"),
        F.avg("vertical_speed").alias("vs_mean"), F.stddev_pop("vertical_speed").alias("vs_sd"),
        F.count(F.lit(1)).alias("group_rows"),
    )

    def z(value: str, mean: str, sd: str) -> Column:
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd)).otherwise(F.lit(0.0))

    scored = rows.join(settled(stats, "model-phases"), ["model", "phase"])
    return scored.select(
        "snapshot_id", "id", "time", "aircraft_code", "phase", "altitude", "vertical_speed", "group_rows",
        z("altitude", "alt_mean", "alt_sd").alias("altitude_z"),
        z("vertical_speed", "vs_mean", "vs_sd").alias("vertical_speed_z"),
    ).withColumn("score", F.sqrt(F.pow("altitude_z", 2) + F.pow("vertical_speed_z", 2)))


def speed_outliers_by_model(clean: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Airborne reports whose ground speed lies more than ``threshold`` population
    standard deviations from the mean of their aircraft model. The per-model
    statistics are one small aggregate joined back to the rows."""
    rows = airborne(clean).select("snapshot_id", "id", "aircraft_code", "ground_speed")
    stats = rows.groupBy("aircraft_code").agg(F.avg("ground_speed").alias("mu"), F.stddev_pop("ground_speed").alias("sd"))
    scored = rows.join(settled(stats.where(F.col("sd") > 0), "model-speeds"), "aircraft_code").withColumn(
        "z", (F.col("ground_speed") - F.col("mu")) / F.col("sd")
    )
    return scored.where(F.abs("z") > threshold).select("snapshot_id", "id", "aircraft_code", "ground_speed", "z")


SPEED_OUTLIERS_BY_MODEL_SQL = with_views(
    """
SELECT snapshot_id, id, aircraft_code, ground_speed, z FROM (
  SELECT c.snapshot_id, c.id, c.aircraft_code, c.ground_speed, (c.ground_speed - s.mu) / s.sd AS z
  FROM clean_flights c JOIN (SELECT aircraft_code, avg(ground_speed) AS mu, stddev_pop(ground_speed) AS sd
                             FROM clean_flights WHERE on_ground = 0 GROUP BY 1) s USING (aircraft_code)
  WHERE c.on_ground = 0 AND s.sd > 0)
WHERE abs(z) > 4
""",
    "clean_flights",
)


# --- imputation -------------------------------------------------------------------------

# Evidence for a report's aircraft model, most specific first: the same flight in
# other snapshots, the same tail number, the same transponder, the same call sign; then
# what the airline flies at that speed and altitude, and what anyone does.
IMPUTATION_KEYS = ("id", "registration", "icao_24bit", "callsign")
PROFILES = {"airline_profile": ("airline_icao", "speed_band", "altitude_band"), "profile": ("speed_band", "altitude_band")}
#: Knots and feet that count as one speed and one altitude.
SPEED_BAND, ALTITUDE_BAND = 50, 5000


def _mode(history: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Most frequent ``value`` per key (ties: smallest value), with its support."""
    counts = history.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return top_one_per_group(counts, keys, [-F.col("n"), F.col(value)], [value, "n"])


def _overall_mode(history: DataFrame, value: str) -> Column:
    """The most frequent value of all (ties: smallest value), as a scalar subquery."""
    counts = history.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(value, F.struct(-F.col("n"), F.col(value)))).scalar()


def _with_bands(reports: DataFrame) -> DataFrame:
    return reports.withColumns({
        "speed_band": F.floor(F.col("ground_speed") / SPEED_BAND), "altitude_band": F.floor(F.col("altitude") / ALTITUDE_BAND)
    })


def aircraft_code_model(history: DataFrame, aircraft_types: DataFrame) -> dict[str, DataFrame | Column]:
    """Lookup tables learned from clean reports of known models: the usual model per
    flight id, registration, transponder, call sign and profile, and overall."""
    known = _with_bands(history.join(aircraft_types.select("aircraft_code"), "aircraft_code", "left_semi"))
    tables = {k: _mode(known, [k], "aircraft_code") for k in IMPUTATION_KEYS}
    tables |= {name: _mode(known, list(keys), "aircraft_code") for name, keys in PROFILES.items()}
    return tables | {"overall": _overall_mode(known, "aircraft_code")}


def impute_aircraft_codes(targets: DataFrame, model: dict[str, DataFrame | Column]) -> DataFrame:
    """Add ``imputed_code`` from the most specific lookup that knows the row and
    ``method`` naming it. Each lookup is one row per key, joined by that key.

    Many rows lack a key. They can't match, so they are dealt to all tasks by a value of
    their own instead of meeting in one."""
    t = _with_bands(targets)
    own = F.concat(F.lit("\x00"), F.xxhash64("snapshot_id", "time", "latitude", "longitude").cast("string"))
    for name in IMPUTATION_KEYS:
        lookup = model[name].select(F.col(name).alias("_key"), F.col("aircraft_code").alias(f"_by_{name}"))
        key = F.when(F.col(name).isNull() | is_sentinel(F.col(name)), own).otherwise(F.col(name))
        t = t.join(lookup, key == F.col("_key"), "left").drop("_key")
    for name, keys in PROFILES.items():
        t = t.join(model[name].select(*keys, F.col("aircraft_code").alias(f"_by_{name}")), list(keys), "left")
    t = t.withColumn("_by_overall", model["overall"])
    steps = [*IMPUTATION_KEYS, *PROFILES, "overall"]
    code = F.coalesce(*[F.col(f"_by_{n}") for n in steps])
    method = F.coalesce(*[F.when(F.col(f"_by_{n}").isNotNull(), F.lit(n)) for n in steps])
    return t.withColumn("imputed_code", code).withColumn("method", method).drop("speed_band", "altitude_band", *[f"_by_{n}" for n in steps])


def aircraft_code_imputation(raw: DataFrame, clean: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Raw reports whose aircraft code is missing (null or a sentinel), with the
    imputed code and the evidence used."""
    missing = raw.where(F.col("aircraft_code").isNull() | is_sentinel(F.col("aircraft_code"))).select(
        "snapshot_id", "time", *IMPUTATION_KEYS, "airline_icao", "ground_speed", "altitude", "latitude", "longitude"
    )
    return impute_aircraft_codes(missing, aircraft_code_model(clean, aircraft_types)).select(
        "snapshot_id", "id", "time", "registration", "airline_icao", "imputed_code", "method"
    )


# --- destination prediction -------------------------------------------------------------


# Past flights that tell where one goes, most specific first.
DESTINATION_EVIDENCE = {
    "number": ["airline_icao", "number", "origin_airport_iata"],
    "airline_origin": ["airline_icao", "origin_airport_iata"],
    "origin": ["origin_airport_iata"],
}
#: Degrees off the course to a destination at which it counts half, once a flight is in the air.
HALF_OFF_DEG = 20.0


def destination_model(history: DataFrame, airports: DataFrame) -> dict[str, DataFrame | Column]:
    """The usual destination (a known airport) per flight number and origin; all destinations
    per airline and origin, and per origin, with the number of flights to each; and the usual
    one overall. Learned from one row per flown flight; an entry holds at most one element per
    airport."""
    phi = F.radians("latitude")
    places = airports.select(
        F.col("iata").alias("destination_airport_iata"), F.radians("longitude").alias("lam"), F.sin(phi).alias("sin_phi"), F.cos(phi).alias("cos_phi")
    )
    known = history.join(places.select("destination_airport_iata"), "destination_airport_iata", "left_semi")

    def choices(keys: list[str]) -> DataFrame:
        counts = known.groupBy(*keys, "destination_airport_iata").agg(F.count(F.lit(1)).alias("n")).join(places, "destination_airport_iata")
        place = F.struct(F.col("destination_airport_iata").alias("iata"), "n", "lam", "sin_phi", "cos_phi")
        return counts.groupBy(*keys).agg(F.collect_list(place).alias("choices"))

    usual = _mode(known, DESTINATION_EVIDENCE["number"], "destination_airport_iata")
    tables = {name: settled(choices(keys), f"destinations-by-{name}") for name, keys in DESTINATION_EVIDENCE.items() if name != "number"}
    return tables | {
        "number": usual.withColumnRenamed("destination_airport_iata", "usual").drop("n"),
        "overall": _overall_mode(known, "destination_airport_iata"),
    }


def _likeliest(choices: str) -> Column:
    """The destination with the most past flights (ties: smallest code). Those off the course of
    a flight in the air count less."""

    def weight(place: Column) -> Column:
        course = bearing_from_radians("_lam", "_sin_phi", "_cos_phi", place["lam"], place["sin_phi"], place["cos_phi"])
        off = F.abs(F.pmod(course - F.col("heading") + 180, F.lit(360.0)) - 180)
        ahead = F.when(F.col("on_ground") == 0, 1 / (1 + F.pow(off / HALF_OFF_DEG, 2)))
        return place["n"] * F.coalesce(ahead, F.lit(1.0))

    return F.array_min(F.transform(choices, lambda place: F.struct((-weight(place)).alias("w"), place["iata"].alias("iata"))))["iata"]


def predict_destinations(targets: DataFrame, model: dict[str, DataFrame | Column]) -> DataFrame:
    """Adds ``predicted_destination`` by the most specific evidence there is, and ``method``.

    ``targets`` are reports. A flight number hardly changes its destination; where only the
    airline or the origin is known, position and heading help to decide. Destinations are
    weighed only for flights that nothing more specific has decided."""
    phi = F.radians("latitude")
    t = targets.join(model["number"].withColumnRenamed("usual", "_by_number"), DESTINATION_EVIDENCE["number"], "left")
    t = t.withColumns({"_lam": F.radians("longitude"), "_sin_phi": F.sin(phi), "_cos_phi": F.cos(phi)})
    decided = F.col("_by_number").isNotNull()
    for name, keys in DESTINATION_EVIDENCE.items():
        if name != "number":
            choices = model[name].withColumnRenamed("choices", "_choices")
            t = t.join(choices, keys, "left").withColumn(f"_by_{name}", F.when(~decided, _likeliest("_choices"))).drop("_choices")
            decided = decided | F.col(f"_by_{name}").isNotNull()
    t = t.withColumn("_by_overall", model["overall"])
    steps = [*DESTINATION_EVIDENCE, "overall"]
    method = F.coalesce(*[F.when(F.col(f"_by_{n}").isNotNull(), F.lit(n)) for n in steps])
    pred = F.coalesce(*[F.col(f"_by_{n}") for n in steps])
    return t.withColumn("predicted_destination", pred).withColumn("method", method).drop(*[f"_by_{n}" for n in steps], "_lam", "_sin_phi", "_cos_phi")


def first_reports(clean: DataFrame) -> DataFrame:
    """Each flight's earliest report: the partial track known when it first appears."""
    return top_one_per_group(
        clean, ["id"], [F.col("time"), F.col("snapshot_id")],
        ["airline_icao", "number", "origin_airport_iata", "destination_airport_iata", "latitude", "longitude", "heading", "on_ground"],
    )


def destination_prediction(clean: DataFrame, past_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Predict the destination of every flight when it is first seen, from where its
    flight number, its airline or others from its origin went in the weeks before, and
    from the course it is on."""
    flown = past_flights.where(F.col("destination_airport_iata").isNotNull())
    return predict_destinations(first_reports(clean), destination_model(flown, airports)).select(
        "id", "airline_icao", F.col("origin_airport_iata").alias("origin"), "predicted_destination", "method",
        F.col("destination_airport_iata").alias("actual_destination"),
    )
