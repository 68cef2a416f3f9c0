"""Properties over generated rows: cleaning is idempotent and only filters, zone
assignment keeps every row, and results do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.operators.cleaning import clean_flights, drop_incomplete, nullify_sentinels
from aerolake.operators.zoning import assign_zone
from aerolake.plans import indicators
from aerolake.schema import DOUBLE_FIELDS, SENTINELS, SERVICE_FIELDS, SNAPSHOT_FLIGHT_SCHEMA, STRING_FIELDS

# Generated values: short codes, the sentinels, near misses, nulls and NaN.
_strings = st.one_of(st.sampled_from(["AAA", "BBB", "x", " N/A", "n/a", "N/A ", *SENTINELS]), st.none())
_longs = st.one_of(st.integers(min_value=-2, max_value=3), st.none())
_doubles = st.one_of(st.floats(min_value=-200, max_value=200, allow_nan=False), st.just(float("nan")), st.none())


def _value(field):
    if field in STRING_FIELDS:
        return _strings
    if field in DOUBLE_FIELDS:
        return _doubles
    return _longs


_row = st.tuples(st.integers(min_value=1, max_value=3), *[_value(f) for f in SERVICE_FIELDS])
_rows = st.lists(_row, max_size=40)

ZONES = [(0, "a", -10.0, 70.0, 45.0, 35.0), (1, "b", 40.0, 75.0, 180.0, -12.0), (2, "c", 150.0, 60.0, -130.0, -40.0)]
SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(r):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)


@settings(**SETTINGS)
@given(_rows)
def test_cleaning_is_an_idempotent_filter(spark, rows):
    df = spark.createDataFrame(rows, SNAPSHOT_FLIGHT_SCHEMA)
    once = clean_flights(df)
    got = Counter(_key(r) for r in once.collect())
    assert got == Counter(_key(r) for r in clean_flights(once).collect())
    assert got == Counter(_key(r) for r in drop_incomplete(nullify_sentinels(df)).collect())
    assert not (got - Counter(_key(r) for r in rows))


@settings(**SETTINGS)
@given(_rows)
def test_zone_assignment_keeps_every_row(spark, rows):
    df = spark.createDataFrame(rows, SNAPSHOT_FLIGHT_SCHEMA)
    boxes = spark.createDataFrame(ZONES, "priority int, zone string, tl_x double, tl_y double, br_x double, br_y double")
    for axes in ("as_coded", "geographic"):
        zoned = assign_zone(df, boxes, axes=axes).collect()
        assert len(zoned) == len(rows)
        assert {r["continent"] for r in zoned} <= {"a", "b", "other"}


@settings(**SETTINGS)
@given(_rows, st.integers(min_value=1, max_value=5))
def test_indicators_do_not_depend_on_partitioning(spark, rows, parts):
    df = clean_flights(spark.createDataFrame(rows, SNAPSHOT_FLIGHT_SCHEMA))
    spread = df.repartition(parts)
    for fn in (indicators.most_active_airline, indicators.aircraft_manufacturer, indicators.top_3_aircraft_models):
        assert sorted(fn(df).collect()) == sorted(fn(spread).collect())
    assert sorted(r["id"] for r in indicators.longest_flight(df).collect()) == sorted(
        r["id"] for r in indicators.longest_flight(spread).collect()
    )


@settings(**SETTINGS)
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(min_value=0, max_value=60)), min_size=1, max_size=80),
    st.integers(min_value=1, max_value=9),
)
def test_previous_row_matches_a_sorted_scan(spark, rows, partitions):
    from aerolake.operators.sequences import with_previous

    distinct = sorted(set(rows))
    df = spark.createDataFrame(distinct, "k string, t long").withColumn("v", F.col("t") * 10)
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"]) for r in with_previous(df, "k", ["t"], ["t", "v"], partitions).collect()}
    want, last = {}, {}
    for k, t in distinct:
        want[(k, t)] = (last[k], last[k] * 10) if k in last else (None, None)
        last[k] = t
    assert got == want


@settings(**SETTINGS)
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(min_value=0, max_value=60), st.booleans()),
        min_size=1, max_size=80,
    ),
    st.integers(min_value=1, max_value=9),
)
def test_fill_forward_matches_a_sorted_scan(spark, rows, partitions):
    from aerolake.operators.sequences import fill_forward

    distinct = sorted({(k, t): (k, t, m) for k, t, m in rows}.values())
    data = [(k, t, t * 10 if m else None) for k, t, m in distinct]
    df = spark.createDataFrame(data, "k string, t long, v long")
    got = {(r["k"], r["t"]): r["filled_v"] for r in fill_forward(df, "k", ["t"], "v", partitions).collect()}
    want, last = {}, {}
    for k, t, v in data:
        if v is not None:
            last[k] = v
        want[(k, t)] = last.get(k)
    assert got == want
