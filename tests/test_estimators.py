"""Panel estimators against dense NumPy: explicit firm and year dummies for two-way fixed
effects, the full hat matrix for HC3, and the variance-component formulas for random effects.
The Spark jobs never hold more than k x k or T x T matrices; here the whole design is dense."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.config import DEFAULT as CFG
from panelforge.operators import regression as R
from panelforge.plans import jobs
from panelforge.plans import study as S

XS = ["leverage", "ln_at", "capx_intensity", "cash_ratio"]
XS3 = ["leverage", "lev_x_size", "ln_at", "capx_intensity", "cash_ratio"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def run(spark, folder):
    return jobs.StudyRun(spark, folder)


@pytest.fixture(scope="module")
def sample(run):
    return run.ctx.sample


@pytest.fixture(scope="module")
def pdf(sample):
    return sample.toPandas()


def dummies(codes):
    levels, inv = np.unique(codes, return_inverse=True)
    d = np.zeros((len(codes), len(levels)))
    d[np.arange(len(codes)), inv] = 1.0
    return d


def residual_maker_apply(d, m):
    """Residuals of m's columns on the columns of d (least squares, rank-safe)."""
    coef, *_ = np.linalg.lstsq(d, m, rcond=None)
    return m - d @ coef


def two_way(pdf):
    return np.hstack([dummies(pdf["gvkey"].to_numpy()), dummies(pdf["fyear"].to_numpy())])


def rel(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    return np.max(np.abs(a - b) / np.maximum(np.abs(b), 1e-12))


def test_pooled_ols_hc3(sample, pdf):
    fit = R.pooled_ols(sample, "roa", XS, "hc3")
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in XS])
    y = pdf["roa"].to_numpy()
    b = np.linalg.inv(x.T @ x)
    beta = b @ x.T @ y
    e = y - x @ beta
    h = np.einsum("ij,jk,ik->i", x, b, x)
    v = b @ (x.T * (e ** 2 / (1 - h) ** 2)) @ x @ b
    assert rel(fit.estimate, beta) < 1e-8
    assert rel(fit.std_error, np.sqrt(np.diag(v))) < 1e-8
    assert fit.terms == ["Intercept", *XS]
    r2 = 1 - (e @ e) / np.sum((y - y.mean()) ** 2)
    assert abs(fit.r2 - r2) < 1e-10


@pytest.mark.parametrize("xs", [XS, XS3])
def test_twfe_clustered_equals_dummy_regression(run, sample, pdf, xs):
    fit = S.fit_model(run.ctx, S.ModelSpec(9, "m", "roa", xs, False, "fixed", True, "clustered", True))
    d = two_way(pdf)
    xw = residual_maker_apply(d, pdf[xs].to_numpy())
    yw = residual_maker_apply(d, pdf[["roa"]].to_numpy())[:, 0]
    b = np.linalg.inv(xw.T @ xw)
    beta = b @ xw.T @ yw
    e = yw - xw @ beta
    n, k = xw.shape
    big_n, t = pdf["gvkey"].nunique(), pdf["fyear"].nunique()
    dof = n - k - (big_n + t - 1)
    firms = pdf["gvkey"].to_numpy()
    scores = np.array([(xw[firms == g] * e[firms == g, None]).sum(axis=0) for g in np.unique(firms)])
    v = (n / dof) * b @ (scores.T @ scores) @ b
    assert rel(fit.estimate, beta) < 1e-8
    assert rel(fit.std_error, np.sqrt(np.diag(v))) < 1e-8
    assert fit.df_resid == dof
    assert abs(fit.r2 - (1 - (e @ e) / (yw @ yw))) < 1e-10


def test_within_transform_is_projection_residual(run, pdf):
    cols = CFG.regression_vars
    frame = run.ctx.within(cols).frame.toPandas()
    got = frame.sort_values(["gvkey", "fyear", *cols]).reset_index(drop=True)
    want = pdf.copy()
    want[cols] = residual_maker_apply(two_way(pdf), pdf[cols].to_numpy())
    # Same multiset of rows: compare per (firm, year) sums, robust to repeated keys.
    g1 = got.groupby(["gvkey", "fyear"])[cols].sum().sort_index()
    g2 = want.groupby(["gvkey", "fyear"])[cols].sum().sort_index()
    assert np.max(np.abs(g1.to_numpy() - g2.to_numpy())) < 1e-9
    # Laws: each column sums to zero within every firm and every year.
    assert np.max(np.abs(got.groupby("gvkey")[cols].sum().to_numpy())) < 1e-9
    assert np.max(np.abs(got.groupby("fyear")[cols].sum().to_numpy())) < 1e-9


def test_within_transform_ignores_firm_and_year_constants(spark, sample):
    shifted = sample.withColumn("roa", F.col("roa") + F.length("gvkey") * 0.37
                                + (F.col("fyear") - 2000) * 0.11)
    a = R.within_transform(sample, ["roa"], "gvkey", "fyear").frame
    b = R.within_transform(shifted, ["roa"], "gvkey", "fyear").frame
    sa = sorted(round(r.roa, 9) + 0.0 for r in a.collect())
    sb = sorted(round(r.roa, 9) + 0.0 for r in b.collect())
    assert sa == sb


def test_alternating_projections_match_exact_slopes(run, sample):
    exact = run.fit(2).estimate
    frame, iterations = R.alternating_projections(sample, ["roa", *XS], "gvkey", "fyear")
    slopes = R.slopes_from_within(frame, "roa", XS)
    assert iterations >= 1
    assert rel(slopes, exact) < 1e-6


def test_alternating_projections_raise_unless_settled(sample):
    with pytest.raises(RuntimeError, match="did not settle"):
        R.alternating_projections(sample, ["roa", *XS], "gvkey", "fyear", max_iter=2)


def test_alternating_projections_with_thousands_of_periods(spark):
    random = np.random.default_rng(6)
    firm, period = np.repeat(np.arange(300), 40), random.integers(0, 3000, 12_000)
    x = random.normal(size=12_000) + firm * 0.01
    y = 0.7 * x + firm * 0.02 + np.sin(period)
    df = spark.createDataFrame(pd.DataFrame({"firm": firm, "day": period, "y": y, "x": x}))
    frame, _ = R.alternating_projections(df, ["y", "x"], "firm", "day", tol=1e-9)
    assert abs(R.slopes_from_within(frame, "y", ["x"])[0] - 0.7) < 1e-7
    plan = frame._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("\n") < 20 and "map(" not in plan.toString()


@pytest.mark.parametrize("intercept", [False, True])
def test_random_effects_formulas(sample, pdf, intercept):
    fit = R.random_effects(sample, "roa", XS, "gvkey", intercept=intercept)
    firms = pdf["gvkey"].to_numpy()
    y = pdf["roa"].to_numpy()
    x = pdf[XS].to_numpy()
    if intercept:
        x = np.column_stack([np.ones(len(y)), x])
    d = dummies(firms)
    counts = d.sum(axis=0)
    n, k = x.shape
    big_n = d.shape[1]
    xw = x - d @ ((d.T @ x) / counts[:, None])
    yw = y - d @ ((d.T @ y) / counts)
    keep = np.std(xw, axis=0) > 1e-12
    bw, *_ = np.linalg.lstsq(xw[:, keep], yw, rcond=None)
    s2e = np.sum((yw - xw[:, keep] @ bw) ** 2) / (n - k - big_n + 1)
    xm, ym = (d.T @ x) / counts[:, None], (d.T @ y) / counts
    bb = np.linalg.lstsq(xm, ym, rcond=None)[0]
    ssr_b = np.sum((ym - xm @ bb) ** 2)
    tbar = big_n / np.sum(1.0 / counts)
    s2u = max(0.0, ssr_b / (big_n - k) - s2e / tbar)
    theta = 1 - np.sqrt(s2e / (counts * s2u + s2e))
    th = d @ theta
    xq = x - th[:, None] * (d @ xm)
    yq = y - th * (d @ ym)
    beta = np.linalg.lstsq(xq, yq, rcond=None)[0]
    assert abs(fit.extra["sigma2_e"] - s2e) < 1e-10 * max(1.0, s2e)
    assert abs(fit.extra["sigma2_u"] - s2u) < 1e-10 * max(1.0, s2u)
    assert rel(fit.estimate, beta) < 1e-8


def test_estimates_do_not_depend_on_partitioning(sample):
    a = R.pooled_ols(sample, "roa", XS)
    b = R.pooled_ols(sample.repartition(7, "roa"), "roa", XS)
    assert rel(a.estimate, b.estimate) < 1e-10
    w1 = R.twfe_clustered(sample, "roa", XS, "gvkey", "fyear")
    w2 = R.twfe_clustered(sample.repartition(5), "roa", XS, "gvkey", "fyear")
    assert rel(w1.estimate, w2.estimate) < 1e-9
    assert rel(w1.std_error, w2.std_error) < 1e-9


def test_regressor_absorbed_by_firm_effects_fails(spark, sample):
    with_const = sample.withColumn("firm_const", F.length("gvkey").cast("double"))
    with pytest.raises(ValueError):
        R.twfe_clustered(with_const, "roa", ["leverage", "firm_const"], "gvkey", "fyear")


def test_collinear_regressors_fail(sample):
    doubled = sample.withColumn("leverage_twice", F.col("leverage") * 2.0)
    with pytest.raises(ValueError, match="collinear"):
        R.pooled_ols(doubled, "roa", ["leverage", "leverage_twice"])


def test_disconnected_panel_warns(spark):
    # Two groups of made-up firms that never share a year: the period effects are not all
    # identified from one connected panel.
    rows = [(f"a{i}", 2000 + t, float(i + t), float((i * 7 + t * 3) % 5)) for i in range(4) for t in range(2)]
    rows += [(f"b{i}", 2010 + t, float(i - t), float((i * 5 + t * 2) % 7)) for i in range(4) for t in range(2)]
    df = spark.createDataFrame(rows, "gvkey string, fyear int, y double, x double")
    with pytest.warns(UserWarning, match="not connected"):
        R.twfe_clustered(df, "y", ["x"], "gvkey", "fyear")


def test_twfe_small_sample_factor(spark, data_root, pdf):
    folder = f"{data_root}/sf0.01"
    default = {r.term: r for r in jobs.twfe_clustered(spark, folder).collect()}
    other = {r.term: r for r in jobs.twfe_clustered_small_sample(spark, folder).collect()}
    n, k = len(pdf), len(XS)
    big_n, t = pdf["gvkey"].nunique(), pdf["fyear"].nunique()
    dof = n - k - (big_n + t - 1)
    ratio = np.sqrt((big_n / (big_n - 1) * (n - 1) / (n - k - t)) / (n / dof))
    for term in XS:
        assert other[term].estimate == pytest.approx(default[term].estimate, rel=1e-12)
        assert other[term].std_error == pytest.approx(default[term].std_error * ratio, rel=1e-9)
