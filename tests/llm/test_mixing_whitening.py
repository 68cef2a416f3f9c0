"""Source mixing and whitening against plain versions on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from aerolake.llm import mixing, whitening
from tests.conftest import spark

__all__ = ["spark"]


def made_up_documents(spark, draw, n):
    odd = [None, "", " \t", "one", "a b c\x0bd\r\n", "w " * 3000]
    rows = [(i, odd[i] if i < len(odd) else "é " * draw.randint(0, 40), draw.choice(["a"] * 6 + ["B", "é", "z", "", None]), "x", 1) for i in range(n)]
    rows += [(900, "again and again", "a", "x", 1)] * 5 + [(None, "no id", "B", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, target int").repartition(5), rows


def filled_targets(sizes, weights=(1, 2, 3)):
    """Shares all words by weight, and again what is above three times a source's own."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[name] for name in full)
        rest = sum(weight[name] for name in names if name not in full)
        target = {name: 3 * sizes[name] if name in full else left * weight[name] / rest for name in names}
        over = {name for name in names if target[name] > 3 * sizes[name] + 1e-9}
        if not over:
            return target
        full |= over


def test_mixture(spark):
    documents, rows = made_up_documents(spark, random.Random(12), 400)
    got = mixing.mixed_words(documents).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((str(r["doc_id"]), r["size"]) for r in got) == sorted((str(i), words(text)) for i, text, *_ in rows)
    sizes, longest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += words(text)
        longest[source] = max(longest[source], words(text))
    targets = filled_targets(sizes)
    for r in got:
        expected = targets[r["source"]] / sizes[r["source"]] if sizes[r["source"]] else 0
        assert r["source_size"] == sizes[r["source"]] and math.isclose(r["target"], targets[r["source"]])
        assert math.floor(expected - 1e-9) <= r["copies"] <= math.ceil(expected - 1e-9) <= 3
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 2 * longest[s] for s in sizes)
    assert sorted(map(str, mixing.mixed_words(documents.repartition(2)).collect())) == sorted(map(str, got))


def test_mixed_documents(spark):
    documents, _ = made_up_documents(spark, random.Random(13), 60)
    documents = documents.where("doc_id < 900")
    plan = mixing.mixing_plan(documents, weights=(5,), seed=3)
    mixed = mixing.mixed_documents(documents, plan)
    assert mixed.columns == [*documents.columns, "copy"]
    assert mixed.count() == sum(r["copies"] for r in plan.collect())
    assert mixing.mixing_plan(documents.limit(0)).collect() == []
    silent = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert {(r["size"], r["target"], r["taken"]) for r in mixing.mixed_words(silent).collect()} == {(0, 0.0, 0)}


@pytest.mark.parametrize("scale", [0.2, 1e5])
def test_whitening(spark, scale):
    draw = np.random.default_rng(13)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * scale + 3).astype(np.float32)
    vectors[:20] = vectors[20]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [None] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, math.nan], [math.inf] * 6]
    table = spark.createDataFrame(rows + [(None, v, "y") for v in odd], "vec_id long, embedding array<float>, component string").repartition(4)
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    variances, _ = np.linalg.eigh(np.cov(x.T, bias=True))
    got = whitening.whiten(table, components=4).collect()
    assert len(got) == 4 * n
    white = np.zeros((n, 4))
    for r in got:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        apart = sum((n * int(v) - s) ** 2 for v, s in zip(x[r["vec_id"]], sums))
        assert r["deviation"] == (apart if apart < 1 << 63 else None) and r["n"] == n
        assert math.isclose(r["explained"], variances[-r["component"]] / variances.sum(), rel_tol=1e-9)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 and got[0]["identity_error"] < 1e-9
    projected = np.abs(np.linalg.eigh(np.cov(x.T, bias=True))[1].T[::-1][:4] @ (x - x.mean(axis=0)).T).T / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs(white), projected, atol=1e-6)


def test_covariance_is_exact(spark):
    """Far from zero and hardly varying, where sums of floats lose all digits."""
    entries = [[float(1 << 30) + i % 2 / 64, float(i % 3)] for i in range(10)]
    n, _, matrix = whitening.covariance(spark.createDataFrame([(v,) for v in entries], "vector array<double>"))
    x = [[int(e * 64) + 1_000_000 for e in v] for v in entries]
    means = [Fraction(sum(c), 10) for c in zip(*x)]
    exact = [[float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in x) / 10) for j in (0, 1)] for i in (0, 1)]
    assert n == 10 and matrix.tolist() == exact


def test_whitening_without_variance(spark):
    empty = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert whitening.whiten(empty).collect() == []
    single = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    got = whitening.whiten(single).collect()
    assert [(r["component"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in got] == [(1, 0, 0.0, 0.0, 0.0), (2, 0, 0.0, 0.0, 0.0)]
