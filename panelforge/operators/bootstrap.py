"""Wild cluster bootstrap: p-values that don't rest on the normal approximation.

Every replicate turns the residuals' signs for whole entities at random and fits the model again. With
entity and period effects, that fit depends on a few sums per entity only. So one pass over the
entities' sums gives all replicates at once, and no replicate touches the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ..session import materialize
from .regression import Fit, WithinResult, _products, _scaled_inverse, _sym_from

REPLICATES = 20_000  # a p-value's standard error is then at most 0.0035
SLICE = 256
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def signs(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """For each entity's seed, a row of ``replicates`` signs (1.0 or -1.0): the bits of numbers that
    follow from the seed alone, by the SplitMix64 generator."""
    steps = np.arange(1, (replicates + 63) // 64 + 1, dtype=np.uint64)
    mixed = seeds.view(np.uint64)[:, None] + steps * SPREAD
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return np.unpackbits(mixed.view(np.uint8), axis=1)[:, :replicates] * 2.0 - 1


def _replicated_sums(replicates: int):
    """Sums of the entities' numbers, each entity with its sign, for every replicate."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            seeds, numbers = batch.column(0).to_numpy(), batch.column(1)
            numbers = numbers.flatten().to_numpy().reshape(len(seeds), -1)
            for at in range(0, len(seeds), SLICE):
                part = signs(seeds[at:at + SLICE], replicates).T @ numbers[at:at + SLICE]
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"replicate": np.arange(replicates), "sums": pa.array([*total])})

    return summed


def wild_cluster_p_value(within: WithinResult, fit: Fit, y: str, term: str, entity: str, period: str,
                         replicates: int = REPLICATES) -> float:
    """P-value of ``term`` in ``fit`` (a ``twfe_clustered`` fit of ``y`` to ``within``): the share of
    replicates whose t-statistic is at least as large, equality up to rounding included.

    A replicate's outcome is the fitted value of the model without the term, plus its residual times a
    random sign of the entity. The signs follow from the entity's name, so that the order and the
    partitions of the rows don't matter. At most ``replicates`` times two numbers per period and
    regressor reach the driver."""
    xs, periods = fit.terms, within.levels
    k, at = len(xs), fit.terms.index(term)
    frame = within.frame
    sums = _sym_from(frame.agg(*_products([F.col(c) for c in (y, *xs)], "p")).first().asDict(), k + 1, "p")
    inverse = _scaled_inverse(sums[1:, 1:])
    others = [j for j in range(k) if j != at]
    slopes = _scaled_inverse(sums[1:, 1:][np.ix_(others, others)]) @ sums[1:, 0][others] if others else []
    # The estimate of the term is the sum of `lean` times the outcome.
    lean = sum((F.lit(float(inverse[at, j])) * F.col(c) for j, c in enumerate(xs)), F.lit(0.0))
    residual = F.col(y) - sum((F.lit(float(b)) * F.col(xs[j]) for b, j in zip(slopes, others)), F.lit(0.0))
    rows = frame.select(entity, period, *xs, lean.alias("_lean"), residual.alias("_residual"))

    def each_period(value: str) -> list:
        return [F.sum(F.when(F.col(period) == p, F.col(value)).otherwise(0.0)) for p in periods]

    size = len(periods) + k
    firms = rows.groupBy(entity).agg(
        F.sum(F.col("_lean") * F.col("_residual")).alias("own"),
        F.array(*each_period("_residual"), *[F.sum(F.col(c) * F.col("_residual")) for c in xs]).alias("moved"),
        *[x.alias(f"v{j}") for j, x in enumerate(
            each_period("_lean") + [F.sum(F.col(c) * F.col("_lean")) for c in xs])])
    firms = materialize(firms, "entity_sums")
    leaned = [F.col(f"v{j}") for j in range(size)]
    fixed = firms.agg(F.sum(F.col("own") * F.col("own")).alias("own"), *_products(leaned, "v")).first().asDict()
    numbers = F.concat("moved", F.array(*[F.col("own") * v for v in leaned]))
    found = (firms.select(F.xxhash64(entity).alias("seed"), numbers.alias("numbers"))
             .mapInArrow(_replicated_sums(replicates), "replicate long, sums array<double>")
             .groupBy("replicate").agg(F.array(*[F.sum(F.col("sums")[j]) for j in range(2 * size)]).alias("sums"))
             .toArrow().column("sums").combine_chunks().flatten().to_numpy().reshape(-1, 2 * size))
    # Each replicate's period effects and change of the slopes; with them, its clustered variance.
    moved = np.column_stack([found[:, :len(periods)] @ within.period_inverse, found[:, len(periods):size] @ inverse])
    variance = (fixed["own"] - 2 * (moved * found[:, size:]).sum(1)
                + ((moved @ _sym_from(fixed, size, "v")) * moved).sum(1)) * fit.nobs / fit.df_resid
    estimate = moved[:, len(periods) + at]
    return float(np.mean(estimate ** 2 >= fit.t_stat[at] ** 2 * variance * (1 - 1e-8)))
