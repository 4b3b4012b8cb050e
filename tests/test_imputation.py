"""Imputed tables give the slopes of the complete one, with larger errors."""

import numpy as np
import pandas as pd

from panelforge.operators.imputation import impute, pooled


def test_slopes_survive_missing_values(spark):
    draw = np.random.default_rng(4)
    n = 4000
    z = draw.normal(size=n)
    a = z + draw.normal(size=n)
    b = a - z + draw.normal(size=n)
    y = 2 * a - b + draw.normal(size=n)
    rows = pd.DataFrame({"id": range(n), "y": y, "z": z, "a": a, "b": b, "c": [None] * n})
    rows.loc[draw.random(n) < 1 / (1 + np.exp(1 - y / 3)), "a"] = np.nan  # more often where y is high
    rows.loc[draw.random(n) < 0.2, "b"] = np.nan
    table = spark.createDataFrame(rows, "id long, y double, z double, a double, b double, c double")
    found = impute(table, ["a", "b", "c"], ["y", "z"], imputations=4, cycles=4).toPandas()
    assert len(found) == 4 * n and found.c.isna().all() and not found[["a", "b"]].isna().any().any()
    fits = []
    for _, one in found.groupby("imputation"):
        one = one.sort_values("id")
        assert (one.a.to_numpy() == rows.a)[rows.a.notna()].all()
        x = np.column_stack([np.ones(n), one.a, one.b])
        slopes, rest, *_ = np.linalg.lstsq(x, one.y, rcond=None)
        fits.append((slopes, np.sqrt(rest / n * np.diag(np.linalg.inv(x.T @ x)))))
    results = pooled(*map(np.array, zip(*fits)))
    for (estimate, error, _, due), exact in zip(results, [0, 2, -1]):
        assert abs(estimate - exact) < 5 * error < 0.3 and 0 < due < 0.9
    again = impute(table.repartition(5), ["a", "b", "c"], ["y", "z"], imputations=4, cycles=4).toPandas()
    assert np.allclose(again.sort_values(["imputation", "id"]).a, found.sort_values(["imputation", "id"]).a)


def test_pooled_errors():
    (estimate, error, p, due), = pooled(np.array([[1.0], [1.0]]), np.array([[0.5], [0.5]]))
    assert (estimate, error, due) == (1.0, 0.5, 0.0) and abs(p - 0.0455) < 1e-3
