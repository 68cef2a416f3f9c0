"""Whitening embeddings by a covariance that comes from variances alone.

The polarisation identity turns the covariance of two dimensions into variances:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So it is enough to add up squares, for
every dimension and every sum of two. Entries are whole numbers in fixed-point form and
every sum is exact, whatever the order of rows or the number of tasks. Each value is
centred before it is squared: by the whole number nearest to its mean at first, and by
the small rest once the sums are complete.

Only these sums reach the Spark driver, one number for each pair of dimensions. It
finds the principal components, and tasks project all vectors on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fixed-point form of an entry: this many steps to 1, shifted by a constant.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Entries in fixed-point form are held within this range, so that no sum overflows.
_LARGEST = float(1 << 40)
#: Squares of sums of two values up to this size add up within 64 bits, for a block of rows.
_SMALL = 1 << 20
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Principal components of a fit list of ``n`` vectors in fixed-point form."""

    n: int
    sums: list[int]
    #: One column per component, divided by the root of its variance (0 where it has none).
    projection: np.ndarray
    #: Share of the total variance of each component.
    explained: np.ndarray


def _fixed_point(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of vectors without null or non-finite entries, and all vectors of a
    batch as whole numbers. All vectors that are not null have the same length."""
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    lists = column.drop_null()
    entries = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    entries = entries.reshape(len(rows), len(entries) // max(1, len(rows)))
    good = np.isfinite(entries).all(axis=1)
    return rows[good], np.clip(np.floor(entries[good] * SCALE) + SHIFT, -_LARGEST, _LARGEST).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        _, values = _fixed_point(batch.column(0))
        for first in range(0, len(values), _BLOCK_ROWS):
            yield values[first : first + _BLOCK_ROWS]


def _rows(first: list[int], second: list[int], n: list[int], totals: list[int]) -> pa.RecordBatch:
    columns = [pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(n, pa.int64()), pa.array(totals, pa.decimal128(38, 0))]
    return pa.record_batch(columns, ["first", "second", "n", "total"])


_SUMS = "first int, second int, n long, total decimal(38,0)"


def _added(vectors: DataFrame, sums) -> dict[tuple[int, int], tuple[int, int]]:
    """Sums made by each task, added up: one entry for each dimension or pair of two."""
    total = vectors.mapInArrow(sums, _SUMS).groupBy("first", "second").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return {(r["first"], r["second"]): (r["n"], int(r["total"])) for r in total.collect()}


def covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each dimension, and their covariance with divisor n.

    ``vectors`` has one column of vectors of equal length; those that are null or hold
    null or non-finite entries don't count."""

    def sums(batches):
        n, total = 0, 0
        for block in _blocks(batches):
            n, total = n + len(block), total + block.sum(axis=0).astype(object)
        if n:
            places = list(range(len(total)))
            yield _rows(places, places, [n] * len(places), list(total))

    found = _added(vectors, sums)
    if not found:
        return 0, [], np.zeros((0, 0))
    dimensions = len(found)
    n, total = found[0, 0][0], [found[i, i][1] for i in range(dimensions)]
    middle = np.array([round(Fraction(t, n)) for t in total])

    def squares(batches):
        added = [0] * dimensions
        for block in _blocks(batches):
            near = block - middle
            if len(near) and np.abs(near).max() > _SMALL:
                near = near.astype(object)
            for i in range(dimensions):
                # The value itself, then its sum with each later one.
                pairs = near[:, i:] + near[:, i : i + 1]
                pairs[:, 0] = near[:, i]
                added[i] = added[i] + (pairs * pairs).sum(axis=0).astype(object)
        for i, row in enumerate(added):
            if not isinstance(row, int):
                yield _rows([i] * len(row), list(range(i, dimensions)), [0] * len(row), list(row))

    squared = _added(vectors, squares)
    rest = [t - n * int(m) for t, m in zip(total, middle)]

    def variance(i: int, j: int) -> int:
        """n² times the variance of a dimension, or of the sum of two."""
        return n * squared[i, j][1] - (rest[i] if i == j else rest[i] + rest[j]) ** 2

    own = [variance(i, i) for i in range(dimensions)]
    matrix = np.zeros((dimensions, dimensions))
    for i in range(dimensions):
        for j in range(i, dimensions):
            crossed = own[i] if i == j else Fraction(variance(i, j) - own[i] - own[j], 2)
            matrix[i, j] = matrix[j, i] = float(Fraction(crossed, n * n))
    return n, total, matrix


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The strongest ``components`` of the vectors, or None if there is no vector.

    Directions in which the vectors do not vary beyond rounding have no projection."""
    n, sums, matrix = covariance(vectors)
    if not n:
        return None
    variances, directions = np.linalg.eigh(matrix)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(matrix))
    varied = variances > trace * len(matrix) * np.finfo(float).eps
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances, 1)), 0)
    explained = np.where(varied, variances / (trace or 1), 0)
    return Whitening(n, sums, directions * scale, explained)


def _centred(values: np.ndarray, fit: Whitening) -> np.ndarray:
    """Values less their means, which are split so that no digit is lost."""
    middle = [round(Fraction(t, fit.n)) for t in fit.sums]
    rest = [float(Fraction(t, fit.n) - m) for t, m in zip(fit.sums, middle)]
    return (values - np.array(middle)) - np.array(rest)


def _deviations(values: np.ndarray, fit: Whitening) -> list[int | None]:
    """Sum of (n x - S)² for each vector; null where it doesn't fit into 64 bits."""
    sums = np.array(fit.sums, object)
    middle = np.array([round(Fraction(t, fit.n)) for t in fit.sums])
    largest = fit.n * (int(np.abs(values - middle).max(initial=0)) + 1)
    if largest**2 * len(sums) < 1 << 63:
        apart = fit.n * (values - middle) - np.array([t - fit.n * int(m) for t, m in zip(fit.sums, middle)])
        return (apart * apart).sum(axis=1).tolist()
    apart = fit.n * values.astype(object) - sums
    return [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity at most."""

    def products(batches):
        added = 0
        for block in _blocks(batches):
            white = _centred(block, fit) @ fit.projection
            added = added + white.T @ white
        if not isinstance(added, int):
            places = np.indices(added.shape).reshape(2, -1)
            yield pa.record_batch([*(pa.array(p.astype(np.int32)) for p in places), pa.array(added.ravel())], ["first", "second", "total"])

    total = vectors.mapInArrow(products, "first int, second int, total double").groupBy("first", "second").agg(F.sum("total").alias("total"))
    varied = fit.explained > 0
    return max(
        (abs(r["total"] / fit.n - (r["first"] == r["second"])) for r in total.collect() if varied[r["first"]] and varied[r["second"]]),
        default=0.0,
    )


def whiten(
    embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Projects all vectors on their principal components, scaled to variance 1.

    One row per vector and component: ``vec_id``, ``component`` (from 1, the strongest
    first), ``n`` (vectors in the fit), ``deviation`` (the vector's squared distance from
    the mean times n², exact; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``. Entries are taken in steps
    of 1/64. Vectors that are null, or hold null or non-finite entries, are dropped; so are
    vectors of another length than most (of the longest, if lengths tie). In a direction
    without any variance all vectors are at 0. Ids may be null or repeat, other columns
    are ignored, and a table without vectors gives no rows."""
    source = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = F.size("vector")
    usual = source.where(length > 0).groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    source = source.where(length == usual["length"])
    vectors = source.select("vector")
    fit = fit_whitening(vectors, components)
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, fit)
    found = fit.projection.shape[1]

    def project(batches):
        for batch in batches:
            rows, values = _fixed_point(batch.column(1))
            for first in range(0, len(rows), _BLOCK_ROWS):
                some, ids = values[first : first + _BLOCK_ROWS], batch.column(0).take(pa.array(rows[first : first + _BLOCK_ROWS]))
                each = pa.array(np.repeat(np.arange(len(some)), found))
                columns = [
                    ids.take(each),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(some))),
                    pa.array(np.full(len(each), fit.n)),
                    pa.array(_deviations(some, fit), pa.int64()).take(each),
                    pa.array((_centred(some, fit) @ fit.projection).ravel()),
                    pa.array(np.tile(fit.explained, len(some))),
                    pa.array(np.full(len(each), error)),
                ]
                yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return source.mapInArrow(project, schema)
