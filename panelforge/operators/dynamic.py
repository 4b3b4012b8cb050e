"""Dynamic panel regression: outcomes that depend on last year's (Arellano and Bond's one-step estimate).

Differences remove the entities' effects, and older outcomes serve as instruments for the lagged one.
Each entity becomes one row of values by year; the moment matrices are sums over those rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .regression import Fit, NotEstimable, _p_values, _scaled_inverse


def _moments(years: int, width: int, regressors: list[tuple[int, int]], slopes: np.ndarray | None):
    """Sums over entities of the instruments' products: with the differences' covariance and with the
    outcome and regressors, or, given ``slopes``, the products of the entities' own scores.

    Column 0 holds the outcome. A regressor is a column and its lag."""
    pairs = [(t, s) for t in range(2, years) for s in range(t - 1)]

    def each_year(value: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Instruments and (outcome, regressors) of each year's differences, zero where there are none."""
        there = ~np.isnan(value[:, :, 0])
        value = np.nan_to_num(value)
        for t in range(2, years):
            used = (there[:, t] & there[:, t - 1] & there[:, t - 2]).astype(float)[:, None]
            change = [value[:, t, 0] - value[:, t - 1, 0]] + [
                value[:, t - lag, c] - value[:, t - lag - 1, c] for c, lag in regressors]
            year = np.zeros((len(value), years - 2))
            year[:, t - 2] = 1
            older = np.zeros((len(value), len(pairs)))
            for i, (of, s) in enumerate(pairs):
                if of == t:
                    older[:, i] = value[:, s, 0]
            change = np.column_stack([*change, year]) * used
            yield np.column_stack([older * used, change[:, 2:]]), change

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
            last, score = None, 0.0
            for z, change in each_year(flat.reshape(-1, years, width)):
                if slopes is None:
                    total = total + np.column_stack([2 * z.T @ z, z.T @ change])
                    if last is not None:
                        total[:, :z.shape[1]] -= z.T @ last + last.T @ z
                    last = z
                else:
                    score = score + z * (change[:, :1] - change[:, 1:] @ slopes[:, None])
            if slopes is not None:
                total = total + score.T @ score
        if not isinstance(total, float):
            yield pa.record_batch({"sums": pa.array([total.ravel()])})

    return summed


def dynamic_panel(df: DataFrame, y: str, regressors: list[tuple[str, int]], entity: str, period: str) -> tuple[Fit, np.ndarray]:
    """Estimates for the changes of ``y`` on those of ``regressors`` (a column and its lag of 0 or 1; the
    first is ``(y, 1)``) with a dummy for each period, and the estimates' covariance, robust and clustered
    by entity. P-values are normal.

    Instruments are the values of ``y`` from two periods before and earlier, one column for each pair of
    periods, and the changes of the other regressors. Several rows of an entity and period count as
    their mean, and only changes over three periods in a row are used. Periods are whole numbers. Raises
    ``NotEstimable`` where a matrix to invert is singular."""
    columns = list(dict.fromkeys([y, *[name for name, _ in regressors]]))
    first, last = df.agg(F.min(period), F.max(period)).first()
    if first is None or last - first < 2:
        raise NotEstimable("there are no three periods in a row")
    years, k = int(last - first) + 1, len(regressors)
    wide = materialize(df.groupBy(entity).agg(F.array(*[
        F.avg(F.when(F.col(period) == first + t, F.col(c))) for t in range(years) for c in columns]).alias("values")),
        "entities_by_year")

    def summed(slopes: np.ndarray | None = None) -> np.ndarray:
        places = [(columns.index(name), lag) for name, lag in regressors]
        parts = wide.select("values").mapInArrow(
            _moments(years, len(columns), places, slopes), "sums array<double>").collect()
        size = (years - 2) * (years - 1) // 2 + k - 1 + years - 2
        return np.sum([part.sums for part in parts], axis=0).reshape(size, -1)

    sums = summed()
    size = len(sums)
    # Pairs of years and years that no change belongs to have no column.
    occurs = np.diag(sums) != 0
    older = (years - 2) * (years - 1) // 2
    occurs[older:older + k - 1] = True
    dummies = np.append(np.ones(k, bool), occurs[-(years - 2):])
    if not dummies[k:].any():
        raise NotEstimable("there are no three periods in a row")
    weight = _scaled_inverse(sums[:, :size][np.ix_(occurs, occurs)])
    zy, zx = sums[occurs, size], sums[occurs, size + 1:][:, dummies]
    inverse = _scaled_inverse(zx.T @ weight @ zx)
    project = inverse @ zx.T @ weight
    found = project @ zy
    slopes = np.zeros(len(dummies))
    slopes[dummies] = found
    covariance = (project @ summed(slopes)[np.ix_(occurs, occurs)] @ project.T)[:k, :k]
    error = np.sqrt(np.diag(covariance))
    terms = [f"lag_{name}" if lag else name for name, lag in regressors]
    fit = Fit(terms=terms, positions=[*range(1, k + 1)], estimate=found[:k], std_error=error,
              t_stat=found[:k] / error, p_value=_p_values(found[:k] / error, None), nobs=0, df_resid=0)
    return fit, covariance


def long_run_effect(fit: Fit, covariance: np.ndarray, term: str, outcome: str) -> tuple[float, float, float]:
    """Effect of a lasting change of ``term`` once the outcome has settled, with its standard error (by the
    delta method) and p-value."""
    own, effect = fit.terms.index(f"lag_{outcome}"), [fit.terms.index(name) for name in (term, f"lag_{term}")]
    rest = 1 - fit.estimate[own]
    found = fit.estimate[effect].sum() / rest
    slope = np.zeros(len(fit.terms))
    slope[effect], slope[own] = 1 / rest, found / rest
    error = float(np.sqrt(slope @ covariance @ slope))
    return float(found), error, float(_p_values(np.array([found / error]), None)[0])
