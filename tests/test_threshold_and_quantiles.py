"""Splits and quantile fits against every possible solution."""

from itertools import combinations

import numpy as np
import pandas as pd

from panelforge.operators import regression as R
from panelforge.operators import threshold
from panelforge.operators.quantile_regression import quantile_regression


def test_every_split_matches_its_own_regression(spark, monkeypatch):
    monkeypatch.setattr(threshold, "ROWS_PER_TASK", 40)
    draw = np.random.default_rng(5)
    firm = np.append(np.repeat(np.arange(20), 5), np.full(60, 20))  # one firm has over a third of the rows
    year = draw.integers(0, 4, len(firm))
    size = np.round(draw.normal(size=len(firm)), 1)
    lever = np.where(draw.random(len(firm)) < 0.3, 0, draw.random(len(firm)))
    y = np.where(size <= 0.4, 1, -1) * lever + size + 0.1 * firm + draw.normal(size=len(firm)) / 5
    rows = pd.DataFrame({"firm": firm, "year": year, "y": y, "lever": lever, "size": size})
    table = spark.createDataFrame(pd.concat([rows, rows[:20]]))
    firm, year, y, lever, size = (table.toPandas()[c].to_numpy() for c in rows)
    within = R.within_transform(table, ["y", "lever", "size"], "firm", "year", keep=("lever", "size"))
    within.frame = within.frame.cache()
    fit = R.twfe_clustered(table, "y", ["lever", "size"], "firm", "year", within=within)
    fits = threshold.split_fits(within, fit, "y", "lever", "size", "firm", "year").cache()
    found = {r.value: (r.rows, r.ssr) for r in fits.collect()}
    dummies = [(codes[:, None] == np.unique(codes)).astype(float) for codes in (firm, year)]
    exact = {}
    for value in np.unique(size):
        design = np.column_stack([*dummies, lever * (size <= value), lever * (size > value), size])
        exact[value] = ((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2).sum()
        rows, ssr = found[value]
        assert rows == (size <= value).sum()
        assert np.isclose(exact[value], fit.extra["ssr"] if ssr is None else ssr, rtol=1e-9)
    share = {v: (size <= v).mean() for v in exact}
    best = min((v for v in exact if 0.15 <= share[v] <= 0.85), key=exact.get)
    assert threshold.best_split(fits, len(y)) == (best, found[best][0])
    assert threshold.best_split(fits, len(y), 0.6) is None


def test_quantiles_reach_the_least_loss(spark):
    draw = np.random.default_rng(6)
    x = np.column_stack([draw.normal(size=14), np.where(draw.random(14) < 0.4, 0, draw.random(14))])
    y = np.round(x @ [1, 2] + draw.standard_t(2, 14), 1) + 100
    table = spark.createDataFrame(pd.DataFrame({"y": y, "a": x[:, 0], "b": x[:, 1] * 1e-3}))
    design = np.column_stack([np.ones(14), x[:, 0], x[:, 1] * 1e-3])

    def loss(b, q):
        left = y - design @ b
        return np.maximum(q * left, (q - 1) * left).sum()

    # A solution goes through as many points as it has coefficients.
    corners = [np.linalg.solve(design[list(c)], y[list(c)]) for c in combinations(range(14), 3)
               if abs(np.linalg.det(design[list(c)])) > 1e-12]
    for q, (b, found) in zip([0.1, 0.5], quantile_regression(table.union(table).repartition(3), "y", ["a", "b"], [0.1, 0.5])):
        least = min(loss(corner, q) for corner in corners)
        assert np.isclose(found, 2 * least, rtol=1e-7) and np.isclose(loss(b, q), least, rtol=1e-7)
    assert np.isnan(quantile_regression(table.limit(0), "y", ["a"], [0.5])[0][0]).all()
