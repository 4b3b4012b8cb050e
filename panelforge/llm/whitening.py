"""Whitened embeddings: coordinates along the leading directions of variation, each with variance 1.

Spark sums the covariance; its leading eigenvalues are found by slicing the spectrum. The signs of an
LDL' factorisation of the shifted covariance tell how many eigenvalues lie above the shift, so
bisection isolates each one. Rayleigh quotient iteration then finds it within a few steps, and two
more counts prove that it has the right number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

STEP, ORIGIN = 64, 1_000_000  # grid on which vectors are compared and summed
LARGEST = 2.0 ** 40
COMPONENTS = 16
LEAST_SHARE = 1e-11  # of the largest eigenvalue; smaller ones are rounding errors


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix that are greater than ``shift``, from the signs of
    the pivots (single ones, or pairs where no diagonal entry is large enough)."""
    left = matrix - shift * np.eye(len(matrix))
    count, tiny = 0, np.finfo(float).eps * (np.abs(matrix).max(initial=0.0) + abs(shift))
    while size := len(left):
        size_of = np.abs(left)
        diagonal = np.diag(size_of)
        best = int(diagonal.argmax())
        i, j = divmod(int(size_of.argmax()), size)
        if diagonal[best] >= 0.6 * size_of[i, j]:
            order, width = [best], 1
        else:
            order, width = [i, j], 2
        if size_of[i, j] <= tiny:  # the rest equals the shift
            return count
        rest = np.setdiff1d(np.arange(size), order, assume_unique=True)
        pivot, across = left[np.ix_(order, order)], left[np.ix_(rest, order)]
        count += 1 if width == 2 else int(pivot[0, 0] > 0)
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(pivot, across.T)
    return count


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as
    columns. Eigenvalues that are zero up to rounding are left out; equal ones get orthogonal vectors."""
    size, bound = len(matrix), float(np.abs(matrix).sum(1).max(initial=0.0))
    if bound == 0:
        return np.empty(0), np.empty((size, 0))
    close = 4 * size * np.finfo(float).eps * bound
    counts = {-close: size, bound + close: 0}
    draw = np.random.default_rng(0)
    values, vectors = [], np.empty((size, 0))

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    def free(vector: np.ndarray) -> np.ndarray:
        """Part of a vector that is orthogonal to the ones found, with length 1."""
        for _ in range(2):
            vector = vector - vectors @ (vectors.T @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    def iterate(shift: float) -> tuple[float, np.ndarray]:
        vector = free(draw.normal(size=size))
        for step in range(50):
            try:
                vector = free(np.linalg.solve(matrix - shift * np.eye(size), vector))
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                shift += close
                continue
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= close:
                return value, vector
            if step >= 2:
                shift = value
        return np.nan, vector

    for number in range(1, min(most, size) + 1):
        while True:
            low = max(shift for shift, count in counts.items() if count >= number)
            high = min(shift for shift, count in counts.items() if count < number)
            alone = counts[low] == number and counts[high] == number - 1
            if alone or high - low <= 2 * close:
                value, vector = iterate((low + high) / 2)
                if low - close <= value <= high + close:
                    break
                if high - low <= 2 * close:
                    raise RuntimeError(f"eigenvalue {number} was not found")
            above((low + high) / 2)
        if value <= LEAST_SHARE * (values or [value])[0]:
            break
        if above(value + 2 * close) >= number or above(value - 2 * close) < number:
            raise RuntimeError(f"eigenvalue {number} has another number")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def grid_vector(vector: Column) -> Column:
    """A vector's entries as whole numbers, ``floor(64 * entry) + 1000000``; null for a vector that is
    null or has an entry that is null, not finite or beyond 2^40."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return F.when(usable, F.transform(
        vector, lambda x: F.floor(x.cast("double") * STEP) + F.lit(ORIGIN).cast("long")))


def _summed(table: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``function`` of the rows' vectors (its result flattened); partitions add up their own."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(function(np.stack(batch.column(0).to_numpy(zero_copy_only=False))).ravel()
                    for batch in batches if len(batch))
        if not isinstance(total, int):
            yield pa.record_batch({"sums": pa.array([total])})

    sums = (table.select("x").mapInArrow(parts, f"sums array<{kind}>")
            .select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum"))
            .orderBy("at").toPandas())
    return sums["sum"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What whitening a table's vectors needs: the number ``n`` of different ones and their sums (both
    exact), eigenvalues and eigenvectors of their covariance, its trace, and the largest difference
    between the whitened vectors' covariance and the identity."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    error: float

    def apply(self, x: Column) -> Column:
        """Whitened form of ``grid_vector`` vectors: one number per component."""
        mean, scaled = np.array(self.sums) / self.n, self.vectors / np.sqrt(self.values)

        @F.arrow_udf("array<double>")
        def whitened(batch: pa.Array) -> pa.Array:
            rows = np.stack(batch.to_numpy(zero_copy_only=False)) - mean
            return pa.array([*(rows @ scaled)], pa.list_(pa.float64()))

        return whitened(x)


def grid_rows(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with their vectors on the grid as ``x``, without those that ``grid_vector`` can't use.
    Vectors of another length than most (the longest of equally common lengths) are left out too."""
    rows = rows.withColumn("x", grid_vector(F.col(vector))).filter("x IS NOT NULL AND size(x) > 0")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("x") == (common.size if common else 0))


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the vectors ``x`` of ``rows`` (see ``grid_rows``), each different one counted once,
    for up to ``components`` components. There are fewer if the vectors vary in fewer directions, and
    none if all are the same. ``None`` for an empty table."""
    different = materialize(rows.select("x").distinct(), "different-vectors")
    n = different.count()
    if not n:
        return None
    sums = [int(x) for x in _summed(different, lambda x: x.sum(0), "long")]
    mean = np.array(sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(different, products, "double").astype(float).reshape(len(sums), -1) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = leading_eigenpairs(covariance, components)
    scaled, error = vectors / np.sqrt(values), 0.0
    if len(values):
        found = _summed(different, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), "double")
        error = float(np.abs(found.astype(float).reshape(len(values), -1) / n - np.eye(len(values))).max())
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)), error)
