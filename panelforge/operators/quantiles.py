"""Exact interpolated quantiles that scale: no task ever holds a whole column or group.

``percentile`` in Spark is exact but buffers every distinct value of a group in one task, and
``percentile_approx`` is not exact. ``exact_quantiles`` finds the order statistics it needs by
histogram refinement, all in DataFrame aggregates:

1. one aggregate gives ``n``, ``min`` and ``max`` per (group, variable); quantile ``q`` needs
   the values at ranks ``floor((n - 1) q)`` and ``ceil((n - 1) q)`` (0-based);
2. while a target rank sits in a value interval with more than ``leaf_rows`` rows, the rows of
   that interval are counted in ``buckets`` equal-width buckets (a grouped count with map-side
   combine, so heavy ties collapse before the shuffle) and the interval shrinks to the one
   bucket holding the rank; an interval whose minimum equals its maximum is resolved at once;
3. a target whose interval holds at most ``leaf_rows`` rows is resolved by a row number over
   just those rows. When every group is that small from the start, step 2 is skipped and each
   group is ranked once.

Bucket assignment is monotone in the value, so every step is exact; each step shrinks the
interval by the bucket count. The result interpolates linearly between the two order
statistics exactly as NumPy's default method does: ``a + (b - a) t``, or ``b - (b - a)(1 - t)``
when ``t >= 0.5``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

LARGEST = sys.float_info.max


def _long_form(df: DataFrame, cols, by) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return (df.select(*[F.col(b) for b in by],
                      F.expr(f"stack({len(cols)}, {pairs}) AS (variable, x)"))
            .where(F.col("x").isNotNull() & ~F.isnan("x")))


def _freeze(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate and cut its lineage (a table in the shared folder)."""
    return materialize(df, "quantile_state")


def exact_quantiles(df: DataFrame, cols, probs, by=(), buckets: int = 4096,
                    leaf_rows: int = 200_000) -> DataFrame:
    """Exact linearly interpolated quantiles of ``cols`` at ``probs`` per group of ``by``.

    Returns ``(*by, variable, prob, n, value)``; NULL and NaN are ignored and ``value`` is NULL
    for a group without values.

    One aggregate decides the path. When every (group, variable) holds at most ``leaf_rows``
    values, the result is one lazy plan: each group is ranked once by a window (a task never
    holds more than ``leaf_rows`` values) and the wanted ranks are picked by a join. Otherwise
    the ranks of the large groups are located by histogram refinement first."""
    by = list(by)
    cols = list(cols)
    probs = [float(p) for p in probs]
    keys = by + ["variable"]
    long = _long_form(df, cols, by)
    stats = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.min("x").alias("lo"), F.max("x").alias("hi"))
    wanted = stats.select(*keys, "n", "lo", "hi",
                          F.explode(F.array(*[F.lit(p) for p in probs])).alias("prob"))
    wanted = wanted.withColumn("r", (F.col("n") - 1).cast("double") * F.col("prob"))
    wanted = wanted.withColumns({"k_lo": F.floor("r").cast("long"),
                                 "k_hi": F.ceil("r").cast("long")})
    if stats.where(F.col("n") > leaf_rows).isEmpty():
        targets = (wanted.select(*keys, F.explode(F.array_distinct(F.array("k_lo", "k_hi")))
                                 .alias("k")).distinct())
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("x")) - 1
        ranked = long.select(*keys, "x", rank.cast("long").alias("k"))
        values = ranked.join(targets, keys + ["k"]).select(*keys, "k", F.col("x").alias("value"))
        return _interpolate(wanted, values, by, keys)
    long = long.persist()
    try:
        wanted = _freeze(wanted)
        state = _freeze(
            wanted.select(*keys, "lo", "hi", "n",
                          F.explode(F.array_distinct(F.array("k_lo", "k_hi"))).alias("k"))
            .distinct()
            .select(*keys, "k", "lo", "hi", F.lit(0).cast("long").alias("below"),
                    F.col("n").alias("cnt")))
        resolved = []
        while True:
            done = state.where(F.col("lo") == F.col("hi"))
            resolved.append(done.select(*keys, "k", F.col("lo").alias("value")))
            open_ = state.where(F.col("lo") < F.col("hi"))
            leaf = open_.where(F.col("cnt") <= leaf_rows)
            resolved.append(_resolve_leaves(long, leaf, keys))
            big = _freeze(open_.where(F.col("cnt") > leaf_rows))
            if big.isEmpty():
                break
            state = _freeze(_refine(long, big, keys, buckets))
        values = _freeze(_union(resolved))
    finally:
        long.unpersist()
    return _interpolate(wanted, values, by, keys)


def _interpolate(wanted: DataFrame, values: DataFrame, by, keys) -> DataFrame:
    """Linear interpolation between the order statistics at ``k_lo`` and ``k_hi``."""
    lo = values.select(*keys, F.col("k").alias("k_lo"), F.col("value").alias("v_lo"))
    hi = values.select(*keys, F.col("k").alias("k_hi"), F.col("value").alias("v_hi"))
    out = wanted.join(lo, keys + ["k_lo"], "left").join(hi, keys + ["k_hi"], "left")
    t = F.col("r") - F.col("k_lo").cast("double")
    diff = F.col("v_hi") - F.col("v_lo")
    value = (F.when((t == 0) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo"))
             .when(t >= 0.5, F.col("v_hi") - diff * (F.lit(1.0) - t))
             .otherwise(F.col("v_lo") + diff * t))
    # Groups with no value at all have no stats row; callers join on ``by`` as they need.
    return out.select(*by, "variable", "prob", "n", value.alias("value"))


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _resolve_leaves(long: DataFrame, leaf: DataFrame, keys) -> DataFrame:
    """Pick rank ``k`` among the at most ``leaf_rows`` values of each target's interval."""
    cand = (long.join(leaf, keys)
            .where(F.col("x").between(F.col("lo"), F.col("hi"))))
    w = Window.partitionBy(*keys, "k").orderBy("x")
    return (cand.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") == F.col("k") - F.col("below") + 1)
            .select(*keys, "k", F.col("x").alias("value")))


def _refine(long: DataFrame, big: DataFrame, keys, buckets: int) -> DataFrame:
    """Shrink each target's interval to the equal-width bucket that holds its rank."""
    cand = long.join(big, keys).where(F.col("x").between(F.col("lo"), F.col("hi")))
    # Halves of values clipped to the finite range: no width overflows, and infinite values fall
    # into the outermost buckets. Where clipping makes both ends equal, only they differ.
    low, high, x = (F.greatest(F.least(F.col(c), F.lit(LARGEST)), F.lit(-LARGEST)) / 2
                    for c in ("lo", "hi", "x"))
    share = F.coalesce(F.try_divide(x - low, high - low),
                       F.when(F.col("x") > F.col("lo"), 1.0).otherwise(0.0))
    bucket = F.least(F.floor(share * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")
    hist = (cand.withColumn("bucket", bucket)
            .groupBy(*keys, "k", "below", "bucket")
            .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("bmin"), F.max("x").alias("bmax")))
    w = Window.partitionBy(*keys, "k").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(w))
    start = F.col("below") + F.col("cum") - F.col("c")
    chosen = hist.where((start <= F.col("k")) & (F.col("k") < F.col("below") + F.col("cum")))
    return chosen.select(*keys, "k", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
                         start.cast("long").alias("below"), F.col("c").alias("cnt"))


def quantile_row(df: DataFrame, cols, probs, **kw) -> dict:
    """Exact quantiles of a whole column set as a small driver-side dict
    ``{(variable, prob): value}``; its size is ``len(cols) * len(probs)``."""
    rows = exact_quantiles(df, cols, probs, **kw).collect()
    return {(r.variable, r.prob): r.value for r in rows}


def approx_quantiles(df: DataFrame, cols, probs, by=(), accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's streaming sketch: each is a value of the column whose rank is
    within ``n / accuracy`` of the exact rank. One aggregate, bounded memory per group."""
    by = list(by)
    probs = [float(p) for p in probs]
    long = _long_form(df, list(cols), by)
    agg = long.groupBy(*by, "variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", probs, accuracy).alias("qs"))
    return agg.select(*by, "variable", "n",
                      F.posexplode("qs").alias("i", "value")).select(
        *by, "variable", F.element_at(F.array(*[F.lit(p) for p in probs]),
                                      F.col("i") + 1).alias("prob"), "n", "value")
