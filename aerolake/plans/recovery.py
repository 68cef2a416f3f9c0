"""Fills gaps in raw reports from other reports of the same flight.

Cleaning drops a whole row for one missing code, although the flight's other reports
often carry it. Only flights with a row that can be completed take part in the vote on
values, and equal values are counted before the shuffle, so whole rows never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.cleaning import clean_flights, drop_incomplete, is_sentinel
from aerolake.operators.relational import top_one_per_group
from aerolake.schema import SERVICE_FIELDS, STRING_FIELDS
from aerolake.sql import with_views

FILLABLE_FIELDS = tuple(f for f in STRING_FIELDS if f != "id")


def _missing(name: str) -> Column:
    return F.col(name).isNull() | is_sentinel(F.col(name))


def _usable(name: str) -> Column:
    """Present, and not a variant of the sentinel such as 'n/a' or ' N/A'."""
    return ~_missing(name) & (F.lower(F.trim(name)) != "n/a")


def recover_incomplete_reports(raw: DataFrame) -> DataFrame:
    """Every row that is complete, or becomes so, with the number of fields ``filled``.

    A missing string becomes the flight's most frequent value of that field (ties: the
    smallest). Numbers, positions and values that are present never change, and rows
    without a usable id are only kept if they are complete."""
    numbers = [f for f in SERVICE_FIELDS if f not in STRING_FIELDS]
    gaps = [_missing(f).cast("int") for f in FILLABLE_FIELDS]
    n_gaps = sum(gaps[1:], gaps[0])
    broken = drop_incomplete(raw, numbers).where(_usable("id") & (n_gaps > 0))
    flights = broken.select("id").distinct()
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.when(_usable(f), F.col(f)).alias("value")) for f in FILLABLE_FIELDS])
    votes = (
        raw.join(flights, "id", "left_semi")
        .select("id", F.inline(values)).where(F.col("value").isNotNull())
        .groupBy("id", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    usual = top_one_per_group(votes, ["id", "field"], [-F.col("n"), F.col("value")], ["value"])
    known = usual.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("known"))
    filled = broken.join(known, "id").select(
        "snapshot_id",
        *[
            F.when(_missing(f), F.col("known")[f]).otherwise(F.col(f)).alias(f) if f in FILLABLE_FIELDS else F.col(f)
            for f in SERVICE_FIELDS
        ],
        n_gaps.alias("filled"),
    )
    whole = clean_flights(raw).select("snapshot_id", *SERVICE_FIELDS, F.lit(0).alias("filled"))
    return whole.unionByName(drop_incomplete(filled))


def _usual_value(name: str) -> str:
    return f"""(SELECT id, {name} AS value FROM raw_flights
      WHERE {name} NOT IN ('N/A', 'NaN', '') AND lower(trim({name})) <> 'n/a'
      GROUP BY id, {name} QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, {name}) = 1)"""


_GAP = "({0} IS NULL OR {0} IN ('N/A', 'NaN', ''))"

RECOVER_INCOMPLETE_REPORTS_SQL = with_views(
    f"""
SELECT * FROM (
  SELECT r.snapshot_id,
    {", ".join(f"CASE WHEN {_GAP.format('r.' + f)} THEN u_{f}.value ELSE r.{f} END AS {f}" if f in FILLABLE_FIELDS else f"r.{f}" for f in SERVICE_FIELDS)},
    {" + ".join(f"CAST({_GAP.format('r.' + f)} AS INTEGER)" for f in FILLABLE_FIELDS)} AS filled
  FROM raw_flights r
  {" ".join(f"LEFT JOIN {_usual_value(f)} u_{f} ON u_{f}.id = r.id AND lower(trim(r.id)) <> 'n/a'" for f in FILLABLE_FIELDS)})
WHERE id NOT IN ('N/A', 'NaN', '') AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND {" AND ".join(f"{f} IS NOT NULL" for f in SERVICE_FIELDS)}
""",
    "raw_flights",
)
