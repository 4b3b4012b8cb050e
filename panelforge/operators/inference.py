"""Reports built from fitted models: the long coefficient table, fit statistics, the
side-by-side regression table, estimator comparisons and hypothesis verdicts.

Their inputs are a few rows per model, so they are small DataFrames made from the fits and
shaped with Spark expressions (``format_number`` gives correctly rounded decimals)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import chi_square_above
from ..functions.expressions import fixed_decimals, significance_stars
from .regression import Fit

def _num(x):
    return None if x is None else float(x)


COEF_SCHEMA = ("model_id long, model string, term string, position int, estimate double, "
               "std_error double, t_stat double, p_value double")


def coefficient_frame(spark: SparkSession, fits: dict, labels: dict) -> DataFrame:
    """One row per (model, term) fitted, intercept included, with significance stars."""
    rows = [(int(mid), labels[mid], *r) for mid, fit in fits.items() for r in fit.rows()]
    df = spark.createDataFrame(rows, COEF_SCHEMA)
    return df.withColumn("stars", significance_stars(F.col("p_value")))


def fit_statistics(spark: SparkSession, fits: dict, labels: dict) -> DataFrame:
    rows = [(int(mid), labels[mid], int(f.nobs), int(f.df_resid), _num(f.r2))
            for mid, f in fits.items()]
    return spark.createDataFrame(rows, "model_id long, model string, nobs bigint, "
                                       "df_resid bigint, r2 double")


def regression_table(coefs: DataFrame, stats: DataFrame, terms: list[str], model_ids: list[int],
                     effects: dict) -> DataFrame:
    """Models side by side: one row per term (estimate with four decimals and stars, its
    standard error in parentheses, blank where the model lacks the term), then the effect rows,
    N with thousands separators and R-squared with three decimals. ``effects`` maps a row label
    to a text per model id."""
    spark = coefs.sparkSession
    grid = spark.createDataFrame([(i + 1, t) for i, t in enumerate(terms)],
                                 "row_order int, variable string")
    cells = coefs.select(
        F.col("term").alias("variable"), "model_id",
        F.concat(fixed_decimals(F.col("estimate"), 4), F.col("stars")).alias("b"),
        F.concat(F.lit("("), fixed_decimals(F.col("std_error"), 4), F.lit(")")).alias("se"))
    wide = cells.groupBy("variable").pivot("model_id", model_ids).agg(
        F.first("b").alias("b"), F.first("se").alias("se"))
    names = []
    for m in model_ids:
        names += [f"model_{m}", f"model_{m}_se"]
    wide = wide.toDF("variable", *names)
    terms_part = grid.join(wide, "variable", "left").select(
        "row_order", "variable", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in names])
    n_terms = len(terms)
    extra = []
    for i, (label, per_model) in enumerate(effects.items()):
        extra.append(tuple([n_terms + i + 1, label] +
                           [x for m in model_ids for x in (per_model[m], None)]))
    schema = "row_order int, variable string, " + ", ".join(f"{c} string" for c in names)
    effect_part = spark.createDataFrame(extra, schema)
    base = n_terms + len(effects)
    pivot_stats = stats.groupBy().pivot("model_id", model_ids).agg(
        F.first(F.format_number(F.col("nobs"), 0)).alias("n"),
        F.first(fixed_decimals(F.col("r2"), 3)).alias("r2"))
    pivot_stats = pivot_stats.toDF(*[f"{k}_{m}" for m in model_ids for k in ("n", "r2")])
    n_row = pivot_stats.select(F.lit(base + 1).alias("row_order"), F.lit("N").alias("variable"),
                               *[x for m in model_ids for x in (
                                   F.col(f"n_{m}").alias(f"model_{m}"),
                                   F.lit(None).cast("string").alias(f"model_{m}_se"))])
    r2_row = pivot_stats.select(F.lit(base + 2).alias("row_order"), F.lit("R²").alias("variable"),
                                *[x for m in model_ids for x in (
                                    F.col(f"r2_{m}").alias(f"model_{m}"),
                                    F.lit(None).cast("string").alias(f"model_{m}_se"))])
    return (terms_part.unionByName(effect_part).unionByName(n_row).unionByName(r2_row)
            .select(F.col("row_order").cast("int"), "variable", *names))


def fe_re_gap(spark: SparkSession, fe: Fit, re: Fit, term: str, threshold: float = 0.005) -> DataFrame:
    """Absolute gap between the fixed- and random-effects coefficient of ``term``; a gap above
    ``threshold`` is non-trivial. Fixed effects are preferred either way (a coefficient gap,
    not a test statistic)."""
    df = spark.createDataFrame([(term, fe.coef(term), re.coef(term))], "term string, fe double, re double")
    gap = F.abs(F.col("fe") - F.col("re"))
    return df.select("term", "fe", "re", gap.alias("gap"), (gap > threshold).alias("nontrivial"),
                     F.lit("fixed effects").alias("preferred"))


def hausman_test(spark: SparkSession, re: Fit) -> DataFrame:
    """Whether the slopes of firm fixed and random effects differ jointly, from a random-effects fit
    without a constant.

    With the difference ``d`` of the slopes and the regressors' cross-products ``W`` within firms
    and ``R`` of the random-effects fit, ``d' [s2e (W^-1 - R^-1)]^-1 d`` is a chi-square variable if
    they don't. ``W^-1 - R^-1 = W^-1 (R - W) R^-1`` spares the difference of two inverses."""
    within, products = re.extra["within_products"], re.extra["products"]
    unit = np.sqrt(np.diag(products))
    d = (re.extra["within_slopes"] - re.estimate) * unit
    w, r = within / np.outer(unit, unit), products / np.outer(unit, unit)
    statistic = max(0.0, float(d @ r @ np.linalg.solve(r - w, w @ d)) / re.extra["sigma2_e"])
    return spark.createDataFrame([(statistic, len(d), chi_square_above(statistic, len(d)))],
                                 "statistic double, df int, p_value double")


def ols_fe_gap(spark: SparkSession, ols: Fit, fe: Fit, term: str, threshold: float = 20.0) -> DataFrame:
    """Percent difference of the pooled and fixed-effects coefficients with both R-squared
    values; above ``threshold`` percent flags omitted-variable bias in the pooled model."""
    df = spark.createDataFrame([(term, ols.coef(term), fe.coef(term), _num(ols.r2), _num(fe.r2))],
                               "term string, ols double, fe double, ols_r2 double, fe_r2 double")
    pct = F.abs(F.try_divide(F.col("ols") - F.col("fe"), F.nullif(F.col("ols"), F.lit(0.0)))) * 100
    return df.select("term", "ols", "fe", pct.alias("pct_diff"), "ols_r2", "fe_r2").withColumn(
        "omitted_variable_bias", F.coalesce(F.col("pct_diff") > threshold, F.lit(False)))


def hypothesis_verdicts(hypotheses: DataFrame, coefs: DataFrame) -> DataFrame:
    """``not significant`` when the model's two-sided p-value is at least ``alpha``, else
    ``supported`` when the estimate has the expected sign, else ``wrong sign``. A term the
    model lacks counts as estimate NULL and p-value 1."""
    c = coefs.select("model_id", "term", "estimate", "p_value")
    j = hypotheses.join(F.broadcast(c), ["model_id", "term"], "left")
    p = F.coalesce(F.col("p_value"), F.lit(1.0))
    verdict = (F.when(p >= F.col("alpha"), "not significant")
               .when(F.signum("estimate") == F.col("expected_sign"), "supported")
               .otherwise("wrong sign"))
    return j.select("hyp_id", F.col("model_id").cast("long"), "term", "estimate",
                    p.alias("p_value"), verdict.alias("verdict"))
