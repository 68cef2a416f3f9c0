"""Stored layers: zones as they were, merged files and CSV copies."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from aerolake.plans import stored
from aerolake.sinks.partitioned import CSV_OPTIONS, as_csv, from_csv
from aerolake.sources.tables import FlightTables
from aerolake.sources.zones import read_zone_document
from tests.conftest import data_dir


class Tables(FlightTables):
    """The odd tables, of which a test can replace some."""

    other: dict = {}

    def table(self, name):
        return self.other.get(name) if name in self.other else super().table(name)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("odd"))


def rows_of(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*sorted(df.columns)).collect())


def test_only_changed_snapshots_are_compared_row_by_row(spark, monkeypatch):
    kind = "snapshot_id bigint, a string, b string"
    old = spark.createDataFrame([(1, None, "x"), (1, "y", "x"), (2, "y", "y"), (2, "y", "y"), (3, "z", None), (4, "w", "w")], kind)
    new = spark.createDataFrame([(1, "y", "x"), (1, None, "x"), (2, "y", "y"), (3, None, "z"), (5, "v", "v")], kind)
    compared, count = set(), stored.count_differences

    def record(a, b):
        compared.update(r[0] for r in a.union(b).collect())
        return count(a, b)

    monkeypatch.setattr(stored, "count_differences", record)
    assert {tuple(r) for r in stored.compare_copies(old, new).collect()} == {(1, 2, 0), (2, 1, 1), (3, 1, 2), (4, None, 1), (5, 1, 1)}
    assert compared == {2, 3, 4, 5}


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up values that CSV readers like to change.
    values = [None, "", " ", " a ", '"', '""', '"a"', ",", "a,b", "\\", "\\N", "\\\\N", 'a\\"b', "a\nb", "a\r\nb", "\r", "\n", "007", "NaN", "N/A", "null", "#x", "é日🙂", "'", "\t", "a\\"]
    rows = [(a, b, float("nan") if i % 3 else None) for i, a in enumerate(values) for b in values]
    table = spark.createDataFrame(rows, "a string, b string, c double")
    as_csv(table).write.options(**CSV_OPTIONS).csv(str(tmp_path / "text"))
    assert rows_of(from_csv(spark.read.schema(table.schema).options(**CSV_OPTIONS).csv(str(tmp_path / "text")))) == rows_of(table)
