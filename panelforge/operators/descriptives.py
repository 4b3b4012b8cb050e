"""Descriptive statistics of a sample: summary table, correlations, histogram, binned means
and medians, and the share of rows above the median."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import (bin_quantile, column_range, cut_bin, cut_edges, histogram_bin,
                       histogram_edges)
from .quantiles import exact_quantiles, quantile_row


def summary_statistics(df: DataFrame, cols, percentiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: count, mean, sample standard deviation (NULL below two values), min, exact
    interpolated percentiles and max. Moments come from one aggregate, percentiles from the
    exact quantile operator; the result has one row per column with its position."""
    cols = list(cols)
    pairs = ", ".join(f"{i + 1}, '{c}', CAST(`{c}` AS DOUBLE)" for i, c in enumerate(cols))
    long = df.select(F.expr(f"stack({len(cols)}, {pairs}) AS (position, variable, x)"))
    moments = long.groupBy("position", "variable").agg(
        F.count("x").cast("long").alias("count"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    qs = exact_quantiles(df, cols, percentiles)
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    wide = qs.groupBy("variable").pivot("prob", [float(p) for p in percentiles]).agg(
        F.first("value"))
    wide = wide.toDF("variable", *names)
    out = moments.join(wide, "variable", "left")
    return out.select(F.col("position").cast("int"), "variable", "count", "mean", "std", "min",
                      *names, "max")


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null, with
    positions ``i``, ``j`` and a strict-lower-triangle flag. All pairs come from one aggregate
    of the stable co-moment sums ``regr_sxx``, ``regr_syy`` and ``regr_sxy``; a zero variance
    gives NULL instead of an error."""
    cols = list(cols)
    aggs = []
    pairs = [(a, a) for a in cols] + list(combinations(cols, 2))
    for n, (a, b) in enumerate(pairs):
        # regr_*(y, x): rows where either is NULL are skipped.
        aggs += [F.regr_sxx(F.col(b), F.col(a)).alias(f"_xx{n}"),
                 F.regr_syy(F.col(b), F.col(a)).alias(f"_yy{n}"),
                 F.regr_sxy(F.col(b), F.col(a)).alias(f"_xy{n}")]
    one = df.agg(*aggs)
    exprs = []
    for n, (a, b) in enumerate(pairs):
        xx, yy, xy = F.col(f"_xx{n}"), F.col(f"_yy{n}"), F.col(f"_xy{n}")
        corr = F.when((xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))
        exprs.append(corr.alias(f"_c{n}"))
    one = one.select(*exprs)
    rows = []
    for n, (a, b) in enumerate(pairs):
        i, j = cols.index(a) + 1, cols.index(b) + 1
        rows.append(f"'{a}', '{b}', {i}, {j}, `_c{n}`")
        if a != b:
            rows.append(f"'{b}', '{a}', {j}, {i}, `_c{n}`")
    long = one.select(F.expr(f"stack({len(rows)}, {', '.join(rows)}) AS (var_a, var_b, i, j, corr)"))
    return long.select("var_a", "var_b", F.col("i").cast("int"), F.col("j").cast("int"),
                       "corr", (F.col("i") > F.col("j")).alias("lower"))


def histogram(df: DataFrame, col: str, n: int = 60) -> DataFrame:
    """Counts in ``n`` equal-width left-closed bins over [min, max] (the last bin closed on both
    sides), empty bins kept with 0. A grouped count, then a join against the ``n`` bins."""
    lo, hi = column_range(df, col)
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows bigint")
    edges = histogram_edges(lo, hi, n)
    counts = (df.where(F.col(col).isNotNull())
              .select(histogram_bin(F.col(col), edges).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    bins = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(n)],
                                 "bin int, lower double, upper double")
    return (bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def mean_and_median(df: DataFrame, col: str) -> DataFrame:
    """Non-null count, mean and exact median of one column, one row."""
    moments = df.agg(F.count(col).cast("long").alias("rows"), F.avg(col).alias("mean"))
    med = exact_quantiles(df, [col], [0.5]).select(F.col("value").alias("median"))
    return moments.crossJoin(med) if med.count() else moments.withColumn(
        "median", F.lit(None).cast("double"))


def median_by_period(df: DataFrame, period: str, col: str) -> DataFrame:
    """Rows and exact median of ``col`` per period."""
    counts = df.groupBy(period).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    med = exact_quantiles(df, [col], [0.5], by=[period]).select(period, F.col("value").alias("median"))
    return counts.join(med, period, "left")


def binned_means(df: DataFrame, x: str, y: str, n: int = 15) -> DataFrame:
    """Mean of both ``x`` and ``y`` in each non-empty right-closed equal-width bin of ``x``."""
    lo, hi = column_range(df, x)
    edges = cut_edges(lo, hi, n)
    spark = df.sparkSession
    if not edges:
        return spark.createDataFrame([], f"bin int, lower double, upper double, rows bigint, "
                                         f"mean_{x} double, mean_{y} double")
    binned = df.where(F.col(x).isNotNull()).withColumn("bin", cut_bin(F.col(x), edges))
    agg = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                    F.avg(x).alias(f"mean_{x}"), F.avg(y).alias(f"mean_{y}"))
    bounds = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(n)],
                                   "bin int, lower double, upper double")
    return agg.join(F.broadcast(bounds), "bin").select(
        "bin", "lower", "upper", "rows", f"mean_{x}", f"mean_{y}")


def grouped_binned_medians(df: DataFrame, split: str, x: str, y: str, n: int = 10,
                           labels=("Low Leverage", "High Leverage")) -> DataFrame:
    """Exact medians of ``x`` and ``y`` per (median half of ``split``, equal-width bin of
    ``x``); both halves share the bins of the whole sample and empty cells are omitted."""
    lo, hi = column_range(df, x)
    edges = cut_edges(lo, hi, n)
    grouped = bin_quantile(df, split, labels=labels, name="grp").withColumn(
        "bin", cut_bin(F.col(x), edges))
    grouped = grouped.where(F.col("grp").isNotNull() & F.col("bin").isNotNull())
    counts = grouped.groupBy("grp", "bin").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    meds = exact_quantiles(grouped, [x, y], [0.5], by=["grp", "bin"])
    wide = meds.groupBy("grp", "bin").pivot("variable", [x, y]).agg(F.first("value"))
    wide = wide.toDF("grp", "bin", f"median_{x}", f"median_{y}")
    spark = df.sparkSession
    bounds = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(n)],
                                   "bin int, lower double, upper double")
    return (counts.join(wide, ["grp", "bin"], "left").join(F.broadcast(bounds), "bin")
            .select("grp", "bin", "lower", "upper", "rows", f"median_{x}", f"median_{y}"))


def share_above_median(df: DataFrame, col: str) -> DataFrame:
    """All rows, rows strictly above the exact median of ``col`` and their percentage."""
    med = quantile_row(df, [col], [0.5]).get((col, 0.5))
    above = F.col(col) > F.lit(med) if med is not None else F.lit(False)
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.count_if(above).cast("long").alias("above")).withColumn(
        "pct", F.try_divide(F.lit(100.0) * F.col("above"), F.col("rows")))
