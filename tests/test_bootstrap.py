"""Bootstrap p-values against refits of every possible pattern of signs."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from panelforge.operators import regression as R
from panelforge.operators.bootstrap import signs, wild_cluster_p_value


def t_of(left, outcome, x, firm, df):
    x, y = left(x), left(outcome)
    inverse = np.linalg.inv(x.T @ x)
    slopes = inverse @ x.T @ y
    scores = firm.T @ (x * (y - x @ slopes)[:, None])
    return slopes[0] / np.sqrt((len(y) / df * inverse @ scores.T @ scores @ inverse)[0, 0])


@pytest.mark.parametrize("effect", [0.0, 0.4])
def test_p_values_match_all_patterns_of_signs(spark, effect):
    draw = np.random.default_rng(3)
    firms = 9
    firm = np.repeat(np.arange(firms), draw.integers(2, 7, firms))
    year = draw.integers(0, 4, len(firm))
    x = draw.normal(size=(len(firm), 2))
    y = effect * x[:, 0] + x[:, 1] + 0.3 * firm + draw.normal(size=len(firm))
    table = spark.createDataFrame(pd.DataFrame({"firm": firm, "year": year, "y": y, "a": x[:, 0], "b": x[:, 1]}))
    within = R.within_transform(table, ["y", "a", "b"], "firm", "year")
    fit = R.twfe_clustered(table, "y", ["a", "b"], "firm", "year", within=within)
    found = wild_cluster_p_value(within, fit, "y", "a", "firm", "year")

    dummies = [(codes[:, None] == np.unique(codes)).astype(float) for codes in (firm, year)]
    design = np.hstack(dummies)
    left = lambda v: v - design @ np.linalg.lstsq(design, v, rcond=None)[0]
    df = len(firm) - 2 - (firms + len(np.unique(year)) - 1)
    original = abs(t_of(left, y, x, dummies[0], df))
    assert np.isclose(original, abs(fit.t_stat[0]))
    restricted = np.column_stack([design, x[:, 1]])
    fitted = restricted @ np.linalg.lstsq(restricted, y, rcond=None)[0]
    exact = np.mean([abs(t_of(left, fitted + (y - fitted) * np.array(pattern)[firm], x, dummies[0], df))
                     >= original * (1 - 1e-9) for pattern in product([-1, 1], repeat=firms)])
    assert abs(found - exact) < 0.015
    assert found == wild_cluster_p_value(
        R.within_transform(table.repartition(5, "b"), ["y", "a", "b"], "firm", "year"), fit, "y", "a", "firm", "year")


def test_signs_are_even():
    found = signs(np.arange(-50, 50), 1000)
    assert found.shape == (100, 1000) and set(np.unique(found)) == {-1.0, 1.0}
    assert abs(found.mean()) < 0.02 and np.abs(found @ found.T / 1000 - np.eye(100)).max() < 0.2
