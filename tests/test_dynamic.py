"""Dynamic panel estimates against explicit matrices of every entity."""

import numpy as np
import pandas as pd
import pytest

from panelforge.operators.dynamic import dynamic_panel, long_run_effect
from panelforge.operators.regression import NotEstimable


def test_estimates_match_explicit_instruments(spark):
    draw = np.random.default_rng(8)
    rows = []
    for firm in range(150):
        y, own = draw.normal(), draw.normal()
        for year in range(2015, 2021):
            x = draw.normal() + own
            y = 0.4 * y + 0.8 * x + own + draw.normal()
            if draw.random() > 0.12:
                rows += [(firm, year, y + d, x + d) for d in ([0] if draw.random() > 0.2 else [-0.5, 0.5])]
    table = pd.DataFrame(rows, columns=["firm", "year", "y", "x"])
    regressors = [("y", 1), ("x", 0), ("x", 1)]
    fit, covariance = dynamic_panel(spark.createDataFrame(table).repartition(3), "y", regressors, "firm", "year")

    cells = table.groupby(["firm", "year"]).mean()
    pairs = [(t, s) for t in range(2017, 2021) for s in range(2015, t - 1)]
    weight, zx, zy, firms = 0, 0, 0, []
    for _, own in cells.groupby("firm"):
        own = own.droplevel(0)
        z, x, y, at = [], [], [], []
        for t in own.index:
            if {t - 1, t - 2} <= set(own.index):
                d = lambda c, s: own[c][s] - own[c][s - 1]
                dummies = [float(t == year) for year in range(2017, 2021)]
                z.append([own.y.get(s, 0.0) * (t == of) for of, s in pairs] + [d("x", t), d("x", t - 1)] + dummies)
                x.append([d("y", t - 1), d("x", t), d("x", t - 1)] + dummies)
                y.append(d("y", t))
                at.append(t)
        if at:
            z, x, y, at = map(np.array, (z, x, y, at))
            apart = np.abs(at[:, None] - at)
            weight = weight + z.T @ (2.0 * (apart == 0) - (apart == 1)) @ z
            zx, zy = zx + z.T @ x, zy + z.T @ y
            firms.append((z, x, y))
    weight = np.linalg.inv(weight)
    project = np.linalg.inv(zx.T @ weight @ zx) @ zx.T @ weight
    slopes = project @ zy
    scores = [z.T @ (y - x @ slopes) for z, x, y in firms]
    exact = project @ sum(np.outer(s, s) for s in scores) @ project.T
    assert fit.terms == ["lag_y", "x", "lag_x"]
    assert np.allclose(fit.estimate, slopes[:3], rtol=1e-7) and np.allclose(covariance, exact[:3, :3], rtol=1e-6)
    effect, error, p = long_run_effect(fit, covariance, "x", "y")
    assert np.isclose(effect, (slopes[1] + slopes[2]) / (1 - slopes[0])) and error > 0 and p < 0.01
    with pytest.raises(NotEstimable):
        dynamic_panel(spark.createDataFrame(table[table.year < 2017]), "y", regressors, "firm", "year")
    with pytest.raises(NotEstimable):
        dynamic_panel(spark.createDataFrame(table[:4]), "y", regressors, "firm", "year")
