"""Effects in three ways against dense dummies."""

import numpy as np
import pandas as pd
import pytest

from panelforge.operators import regression as R
from panelforge.operators.many_way import many_way_transform


def dummies(values):
    return (np.asarray(values)[:, None] == np.unique(values)).astype(float)


@pytest.mark.parametrize("firms, places", [(60, 4), (25, 9)])
def test_three_ways_match_dense_dummies(spark, firms, places):
    draw = np.random.default_rng(firms)
    firm = np.repeat(np.arange(firms), draw.integers(2, 9, firms))
    year = draw.integers(0, 5, len(firm))
    # Firms rarely move, so that many place-year effects hang together; firm 0 has a place of its own.
    place = np.where(firm == 0, places, (firm + (draw.random(len(firm)) < 0.1)) % places) * 10 + year
    trade = (firm // 3) % 3 * 10 + year
    x = draw.normal(size=(len(firm), 2)) + firm[:, None] * 0.1
    y = x @ [0.5, -1] + np.sin(place) + np.cos(trade) + draw.normal(size=len(firm))
    table = spark.createDataFrame(pd.DataFrame({"firm": firm, "place": place, "trade": trade, "y": y, "a": x[:, 0], "b": x[:, 1]}))
    within = many_way_transform(table.repartition(3), ["y", "a", "b"], "firm", ["place", "trade"])
    design = np.hstack([dummies(firm), dummies(place), dummies(trade)])
    assert within.absorbed == np.linalg.matrix_rank(design) and within.nobs == len(firm)
    left = np.column_stack([y, x]) - design @ np.linalg.lstsq(design, np.column_stack([y, x]), rcond=None)[0]
    slopes = np.linalg.lstsq(left[:, 1:], left[:, 0], rcond=None)[0]
    errors = left[:, 0] - left[:, 1:] @ slopes
    scores = dummies(firm).T @ (left[:, 1:] * errors[:, None])
    inverse = np.linalg.inv(left[:, 1:].T @ left[:, 1:])
    df = len(firm) - 2 - within.absorbed
    fit = R.twfe_clustered(table, "y", ["a", "b"], "firm", "", within=within)
    assert fit.df_resid == df and np.allclose(fit.estimate, slopes, atol=1e-9)
    assert np.allclose(fit.std_error, np.sqrt(np.diag(len(firm) / df * inverse @ scores.T @ scores @ inverse)), rtol=1e-7)


def test_too_many_effects_for_the_rows(spark):
    table = spark.createDataFrame([(1, None, 1, 1.0, 2.0), (1, None, 2, 2.0, 1.0), (2, 3, 1, 1.0, 1.0)],
                                  "firm int, place int, trade int, y double, a double")
    for rows in (table, table.limit(0)):
        within = many_way_transform(rows, ["y", "a"], "firm", ["place", "trade"])
        with pytest.raises(R.NotEstimable):
            R.twfe_clustered(rows, "y", ["a"], "firm", "", within=within)
