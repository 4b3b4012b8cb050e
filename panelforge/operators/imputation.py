"""Multiple imputation: estimates that count the uncertainty of missing values.

Every missing value is drawn several times from what the row's other values say about it. Each set of
draws makes a table of its own; the model is fitted to each, and the spread between the fits adds to
the errors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import student_t_two_sided
from ..functions.expressions import nan_to_null
from ..session import materialize
from .regression import _products, _sym_from

IMPUTATIONS, CYCLES = 10, 5


def _normal(*seeds: Column) -> Column:
    """A standard normal number that follows from the seeds alone (by the Box-Muller method)."""
    def even(turn: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(*seeds, F.lit(turn)), 11) + 0.5) / 2.0 ** 53

    return F.sqrt(-2 * F.log(even(1))) * F.cos(2 * np.pi * even(2))


def impute(df: DataFrame, incomplete: list[str], complete: list[str], imputations: int = IMPUTATIONS,
           cycles: int = CYCLES) -> DataFrame:
    """``df`` once for each ``imputation`` (from 0), with draws for what is missing in the columns
    ``incomplete``.

    In turn, each of them is regressed on the others and on ``complete`` (which must have no nulls) over
    the rows that have it. Missing values are then drawn from that regression, its own uncertainty
    included, and kept within the range of the values seen. After a few ``cycles`` the first guesses no
    longer matter. Draws follow from the row's values, so that reruns agree and equal rows get equal
    draws. A column without any value stays null."""
    df = df.withColumns({c: nan_to_null(F.col(c)) for c in incomplete})
    seen = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in incomplete for f in (F.avg, F.min, F.max)]).first()
    used = [c for c in incomplete if seen[f"avg_{c}"] is not None and df.where(F.col(c).isNull()).take(1)]
    table = df.withColumns({"_seed": F.xxhash64(*df.columns), "imputation": F.explode(F.sequence(F.lit(0), F.lit(imputations - 1))),
                            **{f"_missing_{c}": F.col(c).isNull() for c in used}})
    table = materialize(table.fillna({c: seen[f"avg_{c}"] for c in used}), "first_guesses")
    others = {c: [o for o in incomplete if o != c and seen[f"avg_{o}"] is not None] + complete for c in used}
    for cycle in range(cycles):
        for c in used:
            x = [F.lit(1.0), *[F.col(o) for o in others[c]]]
            draws = []
            for row in table.where(~F.col(f"_missing_{c}")).groupBy("imputation").agg(
                    F.count("*").alias("n"), *_products([F.col(c), *x], "p")).collect():
                sums = _sym_from(row.asDict(), len(x) + 1, "p")
                inverse = np.linalg.pinv(sums[1:, 1:], hermitian=True)
                slopes = inverse @ sums[1:, 0]
                rest = max(float(sums[0, 0] - slopes @ sums[1:, 0]), 0.0)
                chance = np.random.default_rng([row["imputation"], cycle, used.index(c)])
                spread = np.sqrt(rest / chance.chisquare(max(row["n"] - len(x), 1)))
                values, vectors = np.linalg.eigh(inverse)
                slopes = slopes + spread * vectors @ (np.sqrt(np.maximum(values, 0)) * chance.normal(size=len(x)))
                draws.append((row["imputation"], slopes.tolist(), float(spread)))
            model = df.sparkSession.createDataFrame(draws, "imputation int, _slopes array<double>, _spread double")
            guess = sum((F.col("_slopes")[i] * v for i, v in enumerate(x)), F.lit(0.0)) + F.col("_spread") * _normal(
                F.col("_seed"), F.col("imputation"), F.lit(cycle), F.lit(c))
            guess = F.greatest(F.least(guess, F.lit(seen[f"max_{c}"])), F.lit(seen[f"min_{c}"]))
            table = materialize(table.join(F.broadcast(model), "imputation").withColumn(
                c, F.when(F.col(f"_missing_{c}"), guess).otherwise(F.col(c))).select(table.columns), "draws")
    return table.select(*df.columns, "imputation")


def pooled(estimates: np.ndarray, errors: np.ndarray) -> list[tuple[float, float, float, float]]:
    """Estimate, standard error, p-value and the share of the variance that is due to missing values, by
    Rubin's rules, for each column of estimates with a row per imputation."""
    found, count = [], len(estimates)
    for b, e in zip(estimates.T, errors.T):
        within, between = float(np.mean(e ** 2)), (1 + 1 / count) * float(np.var(b, ddof=1))
        error = np.sqrt(within + between)
        df = (count - 1) * (1 + within / between) ** 2 if between > 1e-12 * within else 1e9
        found.append((float(b.mean()), float(error), student_t_two_sided(float(b.mean() / error), min(df, 1e9)),
                      between / (within + between)))
    return found
