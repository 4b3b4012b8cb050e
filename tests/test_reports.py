"""The published tables and judgements read consistently from the fits: the side-by-side
table's text cells, the CSV round trip, the coefficient gaps and the hypothesis verdicts."""

from __future__ import annotations

import re

import pytest

from panelforge.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def coefs(spark, folder):
    return {(r.model, r.term): r for r in jobs.coefficient_table(spark, folder).collect()}


@pytest.fixture(scope="module")
def stats(spark, folder):
    return {r.model: r for r in jobs.fit_statistics(spark, folder).collect()}


@pytest.fixture(scope="module")
def table(spark, folder):
    return jobs.regression_table(spark, folder).orderBy("row_order").collect()


@pytest.fixture(scope="module")
def labels(spark, folder):
    specs = spark.read.parquet(f"{folder}/model_specs.parquet").collect()
    return {int(r.model_id): r.label for r in specs}


def stars(p):
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.10 else ""


def test_regression_table_layout(table, coefs, stats, labels):
    assert [r.variable for r in table] == ["leverage", "lev_x_size", "ln_at", "capx_intensity",
                                           "cash_ratio", "Firm FE", "Year FE", "Clustered SE",
                                           "N", "R²"]
    assert [r.row_order for r in table] == list(range(1, 11))
    for row in table[:5]:
        for m in (1, 2, 3):
            cell, se = row[f"model_{m}"], row[f"model_{m}_se"]
            c = coefs.get((labels[m], row.variable))
            if c is None:
                assert (cell, se) == ("", "")
                continue
            assert re.fullmatch(r"-?\d+\.\d{4}\**", cell)
            assert cell == f"{c.estimate:.4f}" + stars(c.p_value)
            assert se == f"({c.std_error:.4f})"
    effects = {r.variable: r for r in table[5:8]}
    assert [effects["Firm FE"][f"model_{m}"] for m in (1, 2, 3)] == ["No", "Yes", "Yes"]
    assert [effects["Clustered SE"][f"model_{m}"] for m in (1, 2, 3)] == ["No", "Yes", "Yes"]
    n_row, r2_row = table[8], table[9]
    for m in (1, 2, 3):
        s = stats[labels[m]]
        assert n_row[f"model_{m}"] == f"{s.nobs:,}"
        assert r2_row[f"model_{m}"] == f"{s.r2:.3f}"
        assert n_row[f"model_{m}_se"] is None and r2_row[f"model_{m}_se"] is None
    assert coefs.get((labels[1], "lev_x_size")) is None
    assert (labels[3], "lev_x_size") in coefs


def test_csv_round_trip_blanks_nulls(spark, folder, table):
    back = {r.variable: r for r in jobs.regression_csv_roundtrip(spark, folder).collect()}
    assert set(back) == {r.variable for r in table}
    for row in table:
        for k, v in row.asDict().items():
            assert back[row.variable][k] == ("" if v is None else v)


def test_fit_statistics_degrees_of_freedom(spark, folder, stats, labels):
    overview = jobs.regression_sample_overview(spark, folder).first()
    assert stats[labels[1]].df_resid == overview.obs - 5
    for m in (1, 2, 3):
        assert stats[labels[m]].nobs == overview.obs
    assert stats[labels[3]].df_resid == stats[labels[2]].df_resid - 1


def test_gaps_and_verdicts_follow_the_fits(spark, folder, coefs, stats, labels):
    fe = coefs[(labels[2], "leverage")].estimate
    ols = coefs[(labels[1], "leverage")].estimate
    re_fit = {r.term: r for r in jobs.random_effects(spark, folder).collect()}
    g = jobs.fe_re_gap(spark, folder).first()
    assert g.fe == pytest.approx(fe) and g.re == pytest.approx(re_fit["leverage"].estimate)
    assert g.gap == pytest.approx(abs(fe - g.re)) and g.nontrivial == (g.gap > 0.005)
    assert g.preferred == "fixed effects"
    o = jobs.ols_fe_gap(spark, folder).first()
    assert o.pct_diff == pytest.approx(abs((ols - fe) / ols) * 100)
    assert o.omitted_variable_bias == (o.pct_diff > 20)
    assert o.fe_r2 == pytest.approx(stats[labels[2]].r2)
    hyps = {r.hyp_id: r for r in spark.read.parquet(f"{folder}/hypotheses.parquet").collect()}
    for v in jobs.hypothesis_verdicts(spark, folder).collect():
        h = hyps[v.hyp_id]
        c = coefs.get((labels[int(h.model_id)], h.term))
        p = 1.0 if c is None else c.p_value
        assert v.p_value == pytest.approx(p)
        if p >= h.alpha:
            assert v.verdict == "not significant"
        else:
            sign = (c.estimate > 0) - (c.estimate < 0)
            assert v.verdict == ("supported" if sign == h.expected_sign else "wrong sign")


def test_flagship_matches_stage_by_stage_table(spark, folder, table):
    full = jobs.full_study(spark, folder).orderBy("row_order").collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in table]


def test_sample_overview_and_year_runs(spark, monkeypatch):
    rows = [("1", 2015, "FRA"), ("1", 2016, "FRA"), ("1", 2016, "FRA"), ("1", 2018, None),
            ("1 ", 2020, "DEU")]
    table = spark.createDataFrame(rows, "gvkey string, fyear int, loc string")

    class Steps:
        sample = table

    monkeypatch.setattr(jobs.StudyRun, "steps", Steps)
    monkeypatch.setattr(jobs.S, "source_tables", lambda *_: {})
    assert [tuple(r) for r in jobs.sample_overview(spark, "").collect()] == [(5, 2, 2, 2015, 2020)]
    assert sorted(tuple(r) for r in jobs.consecutive_year_runs(spark, "").collect()) == [
        ("1", 3, 2015, 2018, 1, 2, False), ("1 ", 1, 2020, 2020, 0, 1, False)]
