"""Whitening of embeddings through shifted Cholesky QR.

Vectors are the rows of a tall matrix that no machine holds.  Each pass sums
the Gram matrix of the centred rows over all partitions, factors it, and the
next pass divides the rows by that factor through triangular solves.  A small
shift on the diagonal keeps the first factorisation safe for nearly dependent
dimensions; after two or three passes the rows are orthonormal.  The product of
the factors is the R of a QR decomposition, and the singular values of R give
variances and components without ever squaring their range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 5
#: Farthest entry from the identity at which the rows count as orthonormal.
ORTHONORMAL = 1e-13
_PARTIAL = "line int, products array<double>"


@dataclass(frozen=True)
class Whitening:
    """What turns a vector ``x`` into uncorrelated coordinates of variance 1."""

    count: int
    centre: np.ndarray  # the mean, as near as doubles come
    remainder: np.ndarray  # what the centre leaves of the mean
    variances: np.ndarray  # falling, of the components below
    components: np.ndarray  # dimensions x components, unit columns
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre) - self.remainder

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    infinite = F.lit(float("inf"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == infinite))
    return vector.isNotNull() & ~odd


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _added_up(vectors: DataFrame, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``matrix(rows)`` over all batches of rows.

    Partial sums meet by line of the matrix, so tasks share the work and the
    driver gets one matrix, whatever the number of partitions.
    """

    def lines(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        products = pa.array(list(total.values()), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), products], names=["line", "products"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix(_rows(batch.column(0))) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield lines(dict(enumerate(total)))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, products in zip(batch.column(0).to_pylist(), _rows(batch.column(1)) if len(batch) else ()):
                total[line] = total.get(line, 0) + products
        if total:
            yield lines(total)

    summed = vectors.mapInArrow(partial, _PARTIAL).repartition("line").mapInArrow(merged, _PARTIAL)
    return np.array([row["products"] for row in sorted(summed.collect(), key=lambda row: row["line"])])


def _divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    solved = np.empty_like(rows)
    for k in range(rows.shape[1]):
        solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
    return solved


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, with a shift where it needs one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, vector_column: str = "vector") -> Whitening:
    """Fit on all usable vectors (see :func:`is_usable`).

    Vectors must have one length; where lengths differ, the most frequent one
    counts (ties: the longest) and the others are left out.  Directions in
    which the vectors do not vary have no component.
    """
    usable = vectors.select(F.col(vector_column).cast("array<double>").alias("vector")).filter(is_usable(F.col("vector")))
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size, count = common or (0, 0)
    if not size:
        return Whitening(count, *np.zeros((3, 0)), np.zeros((0, 0)), 0.0)
    usable = usable.filter(F.size("vector") == size)
    centre = _added_up(usable, lambda rows: rows.sum(axis=0, keepdims=True))[0] / count
    # The mean is rarely a double: what rounding left of it goes in a second step.
    remainder = _added_up(usable, lambda rows: (rows - centre).sum(axis=0, keepdims=True))[0] / count
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = (rows - centre) - remainder
        for factor in factors:
            rows = _divided(rows, factor)
        return rows.T @ rows / count

    product = np.eye(size)
    for _ in range(PASSES):
        left = _added_up(usable, gram)
        if not factors:
            total = float(np.trace(left))
            if not total:
                return Whitening(count, centre, remainder, np.zeros(0), np.zeros((size, 0)), 0.0)
        elif np.abs(left - np.eye(size)).max() < ORTHONORMAL * size:
            break
        shift = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(left) if not factors else 0.0
        factors.append(_factor(left, shift))
        product = factors[-1] @ product
        if len(factors) == PASSES:
            left = _added_up(usable, gram)
    # Dependent dimensions never become orthonormal: the root of the last Gram matrix takes them out.
    values, directions = np.linalg.eigh(left)
    root = directions * np.sqrt(np.maximum(values, 0)) @ directions.T
    _, spread, components = np.linalg.svd(root @ product)
    kept = spread > 64 * size * np.finfo(float).eps * spread[0]
    components = components[kept]
    largest = np.abs(components).argmax(axis=1)
    components *= np.sign(components[np.arange(len(components)), largest])[:, None]
    return Whitening(count, centre, remainder, spread[kept] ** 2, components.T, total)


def leading(whitening: Whitening, most: int) -> Whitening:
    """The same with at most ``most`` components, those of greatest variance."""
    w = whitening
    return Whitening(w.count, w.centre, w.remainder, w.variances[:most], w.components[:, :most], w.total_variance)


def whiten(vectors: DataFrame, whitening: Whitening, vector_column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, the coordinates along each component.

    Unusable vectors and those of another length get null.  A column named
    ``whitened`` is replaced.
    """
    size = len(whitening.centre)
    vector = F.col(vector_column).cast("array<double>")
    fitting = F.when(is_usable(vector) & (F.size(vector) == size), vector)
    rows = vectors.drop("whitened").select("*", fitting.alias("whitened"))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(batch.num_columns - 1)
            there = given.is_valid().to_numpy(zero_copy_only=False)
            found = np.zeros((len(given), len(whitening.variances)))
            if there.any():
                found[there] = whitening.whitened(_rows(given.drop_null()))
            ends = np.concatenate([[0], np.cumsum(np.where(there, found.shape[1], 0))])
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(~there, False)), found[there].ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=batch.schema.names)

    return rows.mapInArrow(projected, rows.schema)


def identity_error(vectors: DataFrame, whitening: Whitening, vector_column: str = "vector") -> float:
    """Largest entry by which the covariance of the whitened vectors misses the identity, over all of them."""
    if not len(whitening.variances):
        return 0.0
    vector = F.col(vector_column).cast("array<double>")
    usable = vectors.select(vector.alias("vector")).filter(is_usable(F.col("vector")) & (F.size("vector") == len(whitening.centre)))

    def covariance(rows: np.ndarray) -> np.ndarray:
        found = whitening.whitened(rows)
        return found.T @ found / whitening.count

    return float(np.abs(_added_up(usable, covariance) - np.eye(len(whitening.variances))).max())
