"""Threshold regression: where along one variable the effect of another changes.

With entity and period effects, the sum of squared residuals at a split follows from running sums over
the rows in the order of the splitting variable. So one ordered pass gives the fit of every possible
split, instead of one regression for each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .regression import Fit, WithinResult, _products, _scaled_inverse, _sym_from

ROWS_PER_TASK = 1_000_000
LEAST_SHARE = 0.15
DISTINCT = 1e-10  # share of the split regressor's squares that the other regressors must leave


def _quadratic(values: list[Column], matrix: np.ndarray) -> Column:
    return sum((F.lit(float(matrix[a, b]) * (1 if a == b else 2)) * values[a] * values[b]
                for a in range(len(values)) for b in range(a, len(values))), F.lit(0.0))


def split_fits(within: WithinResult, fit: Fit, y: str, effect: str, by: str, entity: str,
               period: str) -> DataFrame:
    """Every value of ``by`` (``value``) with the ``rows`` up to it and the sum of squared residuals (``ssr``)
    if the ``effect`` may differ between those rows and the others; ``ssr`` is null where the two
    parts are collinear.

    ``within`` must keep the raw ``effect`` and ``by``, and ``fit`` is its ``twfe_clustered`` fit without
    a split. The part ``z`` of the effect up to a value lowers the sum of squared residuals by
    ``(z'e)^2 / (z' M z)``, with the residuals ``e`` and the projection ``M`` off the effects and the
    regressors. All of it grows from value to value by sums over the rows that join.

    Rows are dealt to tasks by ranges of ``by``, so that neither an entity with very many rows nor the
    order of all rows lies with one task."""
    xs, periods, frame = fit.terms, within.levels, within.frame
    k = len(xs)
    x = [F.col(c) for c in xs]
    sums = _sym_from(frame.agg(*_products([F.col(y), *x], "p")).first().asDict(), k + 1, "p")
    inverse = _scaled_inverse(sums[1:, 1:])
    residual = F.col(y) - sum((F.lit(float(b)) * c for b, c in zip(fit.estimate, x)), F.lit(0.0))
    z = F.col(f"raw_{effect}")

    def each_period(value: Column) -> list[Column]:
        return [F.sum(F.when(F.col(period) == p, value).otherwise(0.0)) for p in periods]

    # Repeated values of an entity join at once; what they bring is one row.
    names = [f"in{t}" for t in range(len(periods))]
    joining = frame.groupBy(entity, F.col(f"raw_{by}").alias("value")).agg(
        F.count("*").alias("rows"), F.sum(z).alias("z"), F.sum(z * z).alias("square"),
        F.sum(z * residual).alias("fitted"), *[F.sum(z * c).alias(f"x{j}") for j, c in enumerate(x)],
        *[c.alias(name) for c, name in zip(each_period(z), names)])
    held = frame.groupBy(entity).agg(F.count("*").alias("T"), *[
        c.alias(f"n{t}") for t, c in enumerate(each_period(F.lit(1.0)))])
    tasks = max(1, -(-within.nobs // ROWS_PER_TASK))
    joining = materialize(joining.join(held, entity).repartitionByRange(tasks, "value")
                          .withColumn("part", F.spark_partition_id()), "joining_rows")
    # The entity's sum before each value: that of earlier parts, and of earlier values in this one.
    earlier = (joining.groupBy(entity, "part").agg(F.sum("z").alias("z")).select(entity, "part", F.coalesce(
        F.sum("z").over(Window.partitionBy(entity).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0)).alias("earlier")))
    here = Window.partitionBy(entity, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("earlier") + F.coalesce(F.sum("z").over(here), F.lit(0.0))
    grown = {"rows": F.col("rows"), "square": F.col("square"), "fitted": F.col("fitted"),
             "of_entities": F.col("z") * (2 * before + F.col("z")) / F.col("T"),
             **{f"x{j}": F.col(f"x{j}") for j in range(k)},
             **{name: F.col(name) - F.col(f"n{t}") * F.col("z") / F.col("T") for t, name in enumerate(names)}}
    steps = materialize(joining.join(earlier, [entity, "part"]).select(
        "part", "value", *[c.alias(name) for name, c in grown.items()]).groupBy("part", "value").agg(
        *[F.sum(name).alias(name) for name in grown]), "values")
    # One row per part: a task can order them.
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = steps.groupBy("part").agg(*[F.sum(name).alias(name) for name in grown]).select(
        "part", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(f"to_{name}") for name in grown])
    running = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    total = steps.join(parts, "part").select("value", *[
        (F.col(f"to_{name}") + F.sum(name).over(running)).alias(name) for name in grown])
    left = (F.col("square") - F.col("of_entities") - _quadratic([F.col(n) for n in names], within.period_inverse)
            - _quadratic([F.col(f"x{j}") for j in range(k)], inverse))
    whole = frame.agg(F.sum(z * z)).first()[0] or 0.0
    apart = left > DISTINCT * F.greatest("square", F.lit(float(whole)) - F.col("square"))
    return total.select("value", "rows", F.when(
        apart, F.lit(fit.extra["ssr"]) - F.col("fitted") * F.col("fitted") / left).alias("ssr"))


def best_split(fits: DataFrame, nobs: int, least_share: float = LEAST_SHARE) -> tuple[float, int] | None:
    """The value with the least sum of squared residuals and its number of rows, among the ``split_fits``
    that leave ``least_share`` of all rows on either side. Sums within 1e-9 of the least tie, and the
    smallest value wins. ``None`` if there is no such value."""
    least = float(np.nextafter(least_share * nobs, 0))  # a share that is met exactly counts
    fits = materialize(fits.where(F.col("rows").between(least, nobs - least) & F.col("ssr").isNotNull()), "splits")
    lowest = fits.agg(F.min("ssr")).first()[0]
    if lowest is None:
        return None
    found = fits.where(F.col("ssr") <= lowest * (1 + 1e-9)).agg(F.min(F.struct("value", "rows"))).first()[0]
    return found["value"], found["rows"]
