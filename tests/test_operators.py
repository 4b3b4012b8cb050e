"""Operators on small rows built here, including the cases where the obvious Spark call
differs from the study's rules: interpolated percentiles, the three binning rules, ties at the
median, forgiving numeric text, NaN versus NULL, rounding and fixed-decimal text."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.functions.expressions import (fixed_decimals, parse_numeric_text,
                                              round_half_even, significance_stars)
from panelforge.operators import cleaning as C
from panelforge.operators import descriptives as D
from panelforge.operators import features as V
from panelforge.operators import profiling as P
from panelforge.operators.quantiles import approx_quantiles, exact_quantiles, quantile_row


def column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_interpolated_percentiles(spark):
    df = column(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    q = quantile_row(df, ["x"], [0.01, 0.99])
    assert q[("x", 0.01)] == pytest.approx(1.04)
    assert q[("x", 0.99)] == pytest.approx(96.16)


def test_exact_quantiles_refine_past_the_leaf_size(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25)])
    df = spark.createDataFrame([(float(v), i % 3) for i, v in enumerate(values)], "x double, g int")
    probs = [0.0, 0.01, 0.3, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, ["x"], probs, by=["g"], buckets=8, leaf_rows=50).collect()
    for r in got:
        part = values[np.arange(len(values)) % 3 == r.g]
        assert r.value == pytest.approx(float(np.quantile(part, r.prob)), abs=1e-12)


def test_quantiles_ignore_null_and_nan(spark):
    df = column(spark, [1.0, None, float("nan"), 3.0])
    assert quantile_row(df, ["x"], [0.5])[("x", 0.5)] == 2.0


def test_approx_quantiles_stay_within_rank_error(spark):
    values = list(range(10_000))
    df = column(spark, [float(v) for v in values])
    r = approx_quantiles(df, ["x"], [0.5], accuracy=1000).first()
    assert abs(r.value - 4999.5) <= 10_000 / 1000 + 1


def test_winsorize_keeps_nulls_and_rows(spark):
    df = column(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    out = V.winsorize(df, ["x"]).collect()
    got = sorted((r.x for r in out), key=lambda v: (v is None, v))
    assert len(got) == 6 and got[-1] is None
    assert got[0] == pytest.approx(1.04) and got[4] == pytest.approx(96.16)


def test_right_closed_cut(spark):
    df = column(spark, [0.0, 1.0, 2.0, 3.0, 4.0, None])
    binned, edges = V.bin_equal_width(df, "x", 4)
    got = [r.bin for r in binned.orderBy(F.col("x").asc_nulls_last()).collect()]
    assert got == [0, 0, 1, 2, 3, None]
    assert edges[0] == pytest.approx(-0.004) and edges[-1] == 4.0


def test_cut_of_constant_column_widens_range(spark):
    binned, edges = V.bin_equal_width(column(spark, [5.0, 5.0]), "x", 10)
    assert edges[0] == pytest.approx(4.995) and edges[-1] == pytest.approx(5.005)
    assert {r.bin for r in binned.collect()} == {4}
    _, zero_edges = V.bin_equal_width(column(spark, [0.0]), "x", 2)
    assert zero_edges == pytest.approx([-0.001, 0.0, 0.001])


def test_histogram_left_closed_keeps_empty_bins(spark):
    h = D.histogram(column(spark, [0.0, 1.0, 2.0, 3.0, 4.0, None]), "x", 4).orderBy("bin").collect()
    assert [r.rows for r in h] == [1, 1, 1, 2]
    h = D.histogram(column(spark, [0.0, 0.0, 10.0]), "x", 5).orderBy("bin").collect()
    assert [r.rows for r in h] == [2, 0, 0, 0, 1]
    flat = D.histogram(column(spark, [3.0, 3.0]), "x", 2).orderBy("bin").collect()
    assert (flat[0].lower, flat[-1].upper) == (2.5, 3.5)
    assert sum(r.rows for r in flat) == 2


def test_median_split_ties_go_low(spark):
    out = V.bin_quantile(column(spark, [1.0, 2.0, 2.0, 2.0, 3.0], "leverage"), "leverage")
    groups = [r.grp for r in out.collect()]
    assert groups.count("Low Leverage") == 4 and groups.count("High Leverage") == 1


def test_median_split_refuses_repeated_edges(spark):
    with pytest.raises(ValueError):
        V.bin_quantile(column(spark, [1.0, 1.0, 1.0, 2.0], "leverage"), "leverage").collect()


def test_binned_means_omit_empty_bins(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.1, 3.0), (1.0, 5.0)], "x double, y double")
    rows = D.binned_means(df, "x", "y", 3).orderBy("bin").collect()
    assert [(r.bin, r.rows, r.mean_y) for r in rows] == [(0, 2, 2.0), (2, 1, 5.0)]


def test_numeric_text(spark):
    # Made-up text values in the shapes an accounts source sends.
    cases = {"12.5": 12.5, " 3.0 ": 3.0, "1.2e+01": 12.0, "-.5": -0.5, "5.": 5.0, "1e3": 1000.0,
             "INF": math.inf, "-Infinity": -math.inf, "n/a": None, "": None, "1,234.000": None,
             "nan": None, "1d": None, "1f": None, "0x10": None, "\t7\n": 7.0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_numeric_text(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_coerce_protects_identifiers(spark):
    df = spark.createDataFrame([("00420042", "12", "x")], "gvkey string, xrd string, note string")
    out = C.coerce_numeric(df, ["gvkey"]).first()
    assert out.gvkey == "00420042" and out.xrd == 12.0 and out.note is None


def test_exact_duplicates_compare_text_exactly_and_nan_equal(spark):
    rows = [("1", 1.0), ("1", 1.0), ("1.0", 1.0), (" 1", 1.0), (None, float("nan")),
            (None, float("nan"))]
    df = spark.createDataFrame(rows, "a string, b double")
    assert C.drop_exact_duplicates(df).count() == 4


def test_key_duplicates_count_surplus_rows(spark):
    rows = [("a", 1.0, 1), ("a", 1.0, 2), ("a", 1.0, 3), ("b", 1.0, 1), (None, None, 1),
            (None, None, 2)]
    df = spark.createDataFrame(rows, "gvkey string, fyear double, v int")
    r = C.count_key_duplicates(df).first()
    assert (r.surplus_rows, r.affected_keys) == (3, 2)


def test_sme_filter_three_valued(spark):
    rows = [(None, 43.0), (0.1, 500.0), (0.25, 44.0), (None, 44.0), (0.3, None), (0.1, None)]
    df = spark.createDataFrame(rows, "emp double, at double")
    kept = {(r.emp, r.at) for r in C.filter_sme(df).collect()}
    assert kept == {(None, 43.0), (0.1, 500.0), (0.1, None)}
    both = {(r.emp, r.at) for r in C.filter_sme(df, combine="and").collect()}
    assert both == set()


def test_quality_filter_treats_nan_as_missing(spark):
    rows = [(float("nan"), 1.0, 1.0), (0.1, 1.0, 1.0), (0.2, 0.0, 1.0), (0.2, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "at double, sale double, seq double")
    kept = C.filter_quality(df, {"at": 0.1, "sale": 0.0, "seq": 0.0}).collect()
    assert [(r.at, r.sale) for r in kept] == [(0.2, 1.0)]


def test_min_obs_counts_repeats_and_allows_gaps(spark):
    rows = [("a", 2015), ("a", 2015), ("a", 2020), ("b", 2015), ("b", 2016), (None, 2015),
            (None, 2016), (None, 2017)]
    df = spark.createDataFrame(rows, "gvkey string, fyear int")
    kept = {r.gvkey for r in C.filter_min_obs(df).collect()}
    assert kept == {"a"}


def test_ratios_zero_fill_and_log(spark):
    df = spark.createDataFrame([(None, None, 2.0), (1.0, 4.0, 0.0), (1.0, 1.0, -1.0)],
                               "ib double, dltt double, at double")
    out = V.add_log(V.add_zero_filled_ratios(V.add_ratio(df, "roa", "ib", "at"),
                                             {"leverage": "dltt"}, "at"), "ln_at", "at").collect()
    assert (out[0].roa, out[0].leverage, out[0].dltt) == (None, 0.0, None)
    assert out[0].ln_at == pytest.approx(math.log(2.0))
    assert (out[1].roa, out[1].leverage, out[1].ln_at) == (None, None, None)
    assert out[2].ln_at is None


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    got = {(r.var_a, r.var_b): r.corr for r in D.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "b")] is None and got[("b", "a")] is None


def test_display_rounding_and_text(spark):
    df = spark.createDataFrame([(0.125, 2.675, 0.01, 0.05, 0.0999, 0.2)],
                               "a double, b double, p1 double, p2 double, p3 double, p4 double")
    r = df.select(round_half_even(F.col("a"), 2).alias("r"),
                  fixed_decimals(F.col("b"), 2).alias("t"),
                  fixed_decimals(F.lit(-1234.56789), 4).alias("neg"),
                  *[significance_stars(F.col(c)).alias(c) for c in ("p1", "p2", "p3", "p4")]).first()
    assert r.r == 0.12 and r.t == "2.67" and r.neg == "-1234.5679"
    assert (r.p1, r.p2, r.p3, r.p4) == ("**", "*", "*", "")


def test_top_values_rank_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["DEU", "FRA", "FRA", "AUT", "DEU", None, None, None]],
                               "loc string")
    got = [(r.rank, r.loc, r.rows) for r in P.top_values(df, "loc", 2).collect()]
    assert got == [(1, "DEU", 2), (2, "FRA", 2)]


def test_normalize_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`GVKEY` int, `Total Assets` int")
    assert C.normalize_columns(df).columns == ["gvkey", "total_assets"]
    with pytest.raises(ValueError):
        C.normalize_columns(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))


def test_select_labelled_orders_and_renames(spark):
    df = spark.createDataFrame([(1.0, 2.0, "a")], "roa double, leverage double, gvkey string")
    out = P.select_labelled(df, [("leverage", "Leverage"), ("roa", "ROA"), ("gvkey", None)])
    assert out.columns == ["Leverage", "ROA", "gvkey"]
    with pytest.raises(ValueError):
        P.select_labelled(df, {"missing": "x"})
