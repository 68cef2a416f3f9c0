"""How punctual airlines are, from past flights and those now under way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.sources.manifests import utc_wall_clock
from aerolake.sql import with_views

#: Flights that leave this many seconds after their slot are late; the industry's 15 minutes.
LATE_AFTER_S = 900

_GROUP = ["airline_icao", "week"]


def current_departures(departures: DataFrame, clean: DataFrame) -> DataFrame:
    """Departed flights with clean reports, under the airline that most reports name.

    Of equally frequent airlines the smallest code wins."""
    named = clean.groupBy("id", "airline_icao").count()
    airline = named.groupBy("id").agg(F.min_by("airline_icao", F.struct(-F.col("count"), "airline_icao")).alias("airline_icao"))
    left = departures.where("scheduled_departure_ts is not null and departure_ts is not null")
    return left.join(airline, "id").select("airline_icao", "scheduled_departure_ts", "departure_ts")


def _ninetieth(delays: DataFrame) -> DataFrame:
    """Per group the least delay that nine in ten flights don't exceed, in microseconds.

    Counts by whole second show in which second it lies; only the delays of that second are
    then ordered, so no task sorts all flights of a large airline."""
    running = Window.partitionBy(*_GROUP).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    second = F.floor(F.col("delay") / 1_000_000).alias("second")
    seconds = delays.groupBy(*_GROUP, second).agg(F.count("*").alias("n"))
    seconds = seconds.withColumns({"upto": F.sum("n").over(running.orderBy("second")), "total": F.sum("n").over(Window.partitionBy(*_GROUP))})
    reached = seconds.where("10 * upto >= 9 * total and 10 * (upto - n) < 9 * total").select(
        *[F.col(c).alias(f"its_{c}") for c in _GROUP], F.col("second").alias("its_second"), (F.col("upto") - F.col("n")).alias("before"), "total"
    )
    values = delays.groupBy(*_GROUP, second, "delay").agg(F.count("*").alias("n"))
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in [*_GROUP, "second"]]
    values = values.join(reached, same).withColumn("upto", F.col("before") + F.sum("n").over(running.orderBy("delay")))
    return values.where("10 * upto >= 9 * total").groupBy(*_GROUP).agg(F.min("delay").alias("ninetieth"))


def airline_punctuality(past_flights: DataFrame, departures: DataFrame, clean: DataFrame) -> DataFrame:
    """Per airline and week: flights, cancellations, share on time, and mean and usual delay.

    A flight belongs to the week, from Monday in UTC, of its slot. It was cancelled if it
    has neither departure, arrival nor destination. Delays are in seconds, negative for early
    departures, and null for a week in which no flight left. ``p90_delay_s`` is the least delay
    that at least 90% of the flights that left don't exceed."""
    none = F.col("departure_ts").isNull() & F.col("arrival_ts").isNull() & F.col("destination_airport_iata").isNull()
    past = past_flights.select("airline_icao", "scheduled_departure_ts", "departure_ts", none.alias("cancelled"))
    flights = past.unionByName(current_departures(departures, clean).withColumn("cancelled", F.lit(False)))
    day = F.to_date(utc_wall_clock(F.col("scheduled_departure_ts")))
    delay = F.unix_micros("departure_ts") - F.unix_micros("scheduled_departure_ts")
    flights = flights.select("airline_icao", F.date_sub(F.next_day(day, "Mon"), 7).alias("week"), "cancelled", delay.alias("delay"))
    weeks = flights.groupBy(*_GROUP).agg(
        F.count("*").alias("flights"),
        F.count_if("cancelled").alias("cancelled"),
        F.avg((F.col("delay") < LATE_AFTER_S * 1_000_000).cast("int")).alias("on_time_share"),
        (F.avg("delay") / 1_000_000).alias("mean_delay_s"),
    )
    usual = _ninetieth(flights.where("delay is not null")).select(*[F.col(c).alias(f"its_{c}") for c in _GROUP], "ninetieth")
    return weeks.join(usual, [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in _GROUP], "left").select(
        *_GROUP, "flights", "cancelled", "on_time_share", "mean_delay_s", (F.col("ninetieth") / 1_000_000).alias("p90_delay_s")
    )


AIRLINE_PUNCTUALITY_SQL = with_views(
    """
WITH named AS (SELECT id, airline_icao, count(*) AS n FROM clean_flights GROUP BY ALL),
flights AS (
    SELECT airline_icao, scheduled_departure_ts, departure_ts,
           departure_ts IS NULL AND arrival_ts IS NULL AND destination_airport_iata IS NULL AS cancelled
    FROM past_flights
    UNION ALL
    SELECT (SELECT airline_icao FROM named n WHERE n.id = d.id ORDER BY n.n DESC, airline_icao LIMIT 1),
           scheduled_departure_ts, departure_ts, false
    FROM flight_departures d
    WHERE scheduled_departure_ts IS NOT NULL AND departure_ts IS NOT NULL AND id IN (SELECT id FROM named)),
delays AS (
    SELECT airline_icao, CAST(date_trunc('week', scheduled_departure_ts AT TIME ZONE 'UTC') AS DATE) AS week, cancelled,
           (epoch_us(departure_ts) - epoch_us(scheduled_departure_ts)) / 1e6 AS delay
    FROM flights)
SELECT airline_icao, week, count(*) AS flights, count(*) FILTER (cancelled) AS cancelled,
       avg(CASE WHEN delay < 900 THEN 1.0 WHEN delay IS NOT NULL THEN 0.0 END) AS on_time_share, avg(delay) AS mean_delay_s,
       list_sort(list(delay) FILTER (delay IS NOT NULL))[(9 * count(delay) + 9) // 10] AS p90_delay_s
FROM delays GROUP BY airline_icao, week
""",
    "clean_flights",
)
