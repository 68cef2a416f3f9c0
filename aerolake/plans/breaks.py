"""Days on which an airline's number of flights changed level.

A series of daily counts is cut into segments of constant level. More cuts fit the counts
better but each has a price, which grows with how much the counts vary from day to day,
so noise alone does not pay for one.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources.manifests import utc_wall_clock

#: Costs that differ by less than this share count as equal.
_TIE = 1e-9


def level_breaks(counts: np.ndarray) -> list[int]:
    """Places at which new segments start, for the least total cost.

    The cost is the sum of squared differences from each segment's mean, plus
    ``2 s ln(n)`` per break, where ``s`` is half the mean squared difference between
    neighbours. Of equal costs the fewest breaks win, then the earliest ones. Built up from
    the end: the best cuts of what follows a break don't depend on what comes before."""
    n = len(counts)
    if n < 2:
        return []
    price = np.mean(np.diff(counts.astype(float)) ** 2) * np.log(n)
    sums = np.concatenate([[0], np.cumsum(counts)])
    squares = np.concatenate([[0], np.cumsum(counts * counts)])
    cost, breaks, after = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        length = ends - start
        apart = (length * (squares[ends] - squares[start]) - (sums[ends] - sums[start]) ** 2) / length
        total = apart + cost[ends] + price * (ends < n)
        used = breaks[ends] + (ends < n)
        best = np.flatnonzero(total <= total.min() * (1 + _TIE))
        chosen = best[np.lexsort((best, used[best]))[0]]
        cost[start], breaks[start], after[start] = total[chosen], used[chosen], ends[chosen]
    found, at = [], after[0]
    while at < n:
        found.append(int(at))
        at = after[at]
    return found


def airline_activity_breaks(past_flights: DataFrame) -> DataFrame:
    """Per airline and break: the first day of the new level, and the levels around it.

    Flights are counted by the UTC day of their departure; those that did not leave don't
    count. Series run from the first to the last day of all airlines, with 0 on days
    without a flight. Spark brings them down to one number per airline and day; only
    these reach the search, one airline at a time."""
    left = past_flights.where(F.col("departure_ts").isNotNull()).select("airline_icao", F.to_date(utc_wall_clock(F.col("departure_ts"))).alias("day"))
    daily = left.groupBy("airline_icao", "day").agg(F.count("*").alias("flights"))
    first, last = left.agg(F.min("day"), F.max("day")).first()

    def search(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        counts = np.zeros((last - first).days + 1, int)
        counts[[(day - first).days for day in series["day"].to_pylist()]] = series["flights"].to_numpy()
        cuts = level_breaks(counts)
        levels = [part.mean() for part in np.split(counts, cuts)]
        columns = {
            "airline_icao": pa.array([key[0].as_py()] * len(cuts), pa.string()),
            "break_day": pa.array([first + timedelta(cut) for cut in cuts], pa.date32()),
            "level_before": pa.array(levels[:-1], pa.float64()),
            "level_after": pa.array(levels[1:], pa.float64()),
        }
        return pa.table(columns)

    schema = "airline_icao string, break_day date, level_before double, level_after double"
    return daily.groupBy("airline_icao").applyInArrow(search, schema)
