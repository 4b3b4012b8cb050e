"""Quantile regression over tables of any size.

The check loss of a quantile has corners. A loss with rounded corners has the same minimum up to a
known error, and Newton's method finds it from sums over the rows. The corners are sharpened until that
error no longer counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

TOLERANCE = 1e-8  # of the loss
PASSES, SHARPEN = 400, 8
LENGTHS = np.array([1.0, 0.5, 0.2, 0.05, 0.01, 0.001, 0.0])  # of a Newton step, tried in one pass


def _losses(trials: np.ndarray, quantile: np.ndarray, width: np.ndarray):
    """Per trial, summed over the rows: the loss, the rounded loss, and the latter's slope and curvature.
    The size of a residual ``r`` is rounded to ``sqrt(r^2 + width^2)``."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = trials.shape[1]
        total = np.zeros((len(trials), 2 + k + k * k))
        for batch in batches:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            y, x = rows[:, 0], np.column_stack([np.ones(len(rows)), rows[:, 1:]])
            left = y[:, None] - x @ trials.T
            tilt, size = (quantile - 0.5) * left, np.hypot(left, width)
            total[:, 0] += (tilt + np.abs(left) / 2).sum(0)
            total[:, 1] += (tilt + size / 2).sum(0)
            total[:, 2:2 + k] -= (quantile - 0.5 + left / size / 2).T @ x
            total[:, 2 + k:] += ((width / size) ** 2 / size / 2).T @ (x[:, :, None] * x[:, None]).reshape(-1, k * k)
        yield pa.record_batch({"sums": pa.array([total.ravel()])})

    return summed


def _minimise(losses: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], quantiles: list[float],
              k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and loss of each quantile, from a function that sums up ``_losses`` over all rows."""
    q, lengths = np.array(quantiles), len(LENGTHS)
    at, step, found = np.zeros((len(q), k)), np.zeros((len(q), k)), np.zeros(len(q))
    width, unsettled = np.ones(len(q)), np.ones(len(q), bool)
    for _ in range(PASSES):
        open_ = np.flatnonzero(unsettled)
        if not len(open_):
            return at, found
        trials = (at[open_, None] + LENGTHS[:, None] * step[open_, None]).reshape(-1, k)
        sums = losses(trials, np.repeat(q[open_], lengths), np.repeat(width[open_], lengths))
        for i, tried in zip(open_, sums.reshape(len(open_), lengths, -1)):
            best = int(tried[:, 1].argmin())
            at[i] += LENGTHS[best] * step[i]
            found[i], rounded = tried[best, :2]
            slope, curve = tried[best, 2:2 + k], tried[best, 2 + k:].reshape(k, k)
            # A trace of the diagonal decides between the solutions of collinear columns.
            step[i] = -np.linalg.solve(curve + 1e-13 * np.trace(curve) * np.eye(k), slope)
            # How far the rounded loss is from the loss, and by how much it can still fall.
            rounding, rest = rounded - found[i], -slope @ step[i]
            enough = TOLERANCE / 4 * found[i] + 1e-13 * n
            if rest <= max(enough, rounding / 10):
                unsettled[i] = rest > enough or rounding > enough
                width[i] /= SHARPEN
    raise RuntimeError(f"the quantiles did not settle within {PASSES} passes")


def quantile_regression(df: DataFrame, y: str, xs: list[str], quantiles: list[float]) -> list[tuple[np.ndarray, float]]:
    """For each quantile ``q``, the constant and slopes that minimise the sum of ``q * r`` over residuals
    ``r >= 0`` and ``(q - 1) * r`` over others, and that sum. Where several solutions do, it is one of them.

    The sum is within ``TOLERANCE`` of the least one, relatively. Repeated rows count each time; rows
    must have no nulls. An empty table gives NaN and a loss of 0. All quantiles share each pass over the
    rows, which brings a few numbers per partition to the driver."""
    cols, k = [y, *xs], len(xs) + 1
    stats = df.agg(F.count("*"), *map(F.avg, cols), *map(F.stddev_pop, cols)).first()
    n = stats[0]
    if not n:
        return [(np.full(k, np.nan), 0.0) for _ in quantiles]
    mean, unit = np.array(stats[1:k + 1]), np.array([s or 1.0 for s in stats[k + 1:]])
    rows = materialize(df.select(*[((F.col(c) - F.lit(float(m))) / F.lit(float(u))).alias(f"c{i}")
                                   for i, (c, m, u) in enumerate(zip(cols, mean, unit))]), "standard_rows")

    def losses(*trials: np.ndarray) -> np.ndarray:
        parts = rows.mapInArrow(_losses(*trials), "sums array<double>").collect()
        return np.sum([part.sums for part in parts], axis=0)

    at, found = _minimise(losses, quantiles, k, n)
    slopes = at[:, 1:] * unit[0] / unit[1:]
    constant = mean[0] + at[:, 0] * unit[0] - slopes @ mean[1:]
    return [(np.append(c, b), float(loss * unit[0])) for c, b, loss in zip(constant, slopes, found)]
