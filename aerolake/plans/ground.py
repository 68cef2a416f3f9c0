"""How many aircraft stand at an airport at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.plans.spatial import nearest_airport_for_grounded


def ground_stays(placed: DataFrame) -> DataFrame:
    """One stay for each flight and airport, from its first report there to its last."""
    return placed.groupBy("iata", "id").agg(F.min("time").alias("start"), F.max("time").alias("end"))


def ground_occupancy(stays: DataFrame) -> DataFrame:
    """Per airport, the most stays that cover the same second, and when.

    A sweep over time: a stay adds one in the second in which it starts and takes one off
    in the second after its end. Changes of one second are added up before the airports'
    seconds are put in order, so a busy airport brings one row per second, not per stay.
    ``peak_from`` is the first second at the peak, ``peak_seconds`` the number of all."""
    after = F.try_add("end", F.lit(1))  # null for the last second there is: such a stay does not end
    events = stays.select(
        "iata", F.inline(F.array(F.struct(F.col("start").alias("second"), F.lit(1).alias("change")), F.struct(after.alias("second"), F.lit(-1).alias("change"))))
    ).where(F.col("second").isNotNull())
    changes = events.groupBy("iata", "second").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("iata").orderBy("second")
    present = changes.select(
        "iata", "second", F.sum("change").over(order).alias("present"), F.try_subtract(F.lead("second").over(order), F.col("second")).alias("lasts")
    )
    at_peak = present.groupBy("iata", "present").agg(F.min("second").alias("peak_from"), F.coalesce(F.sum("lasts"), F.lit(1)).alias("peak_seconds"))
    peaks = at_peak.groupBy("iata").agg(F.max(F.struct("present", "peak_from", "peak_seconds")).alias("peak"))
    counts = stays.groupBy("iata").agg(F.count("*").alias("stays"))
    return counts.join(peaks, "iata").select("iata", "stays", F.col("peak.present").alias("peak"), "peak.peak_from", "peak.peak_seconds")


def airport_ground_occupancy(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Peak of aircraft on the ground for each airport that has any."""
    return ground_occupancy(ground_stays(nearest_airport_for_grounded(clean, airports)))
