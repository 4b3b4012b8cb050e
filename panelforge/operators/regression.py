"""Panel regressions as Spark jobs: pooled OLS with HC3 errors, the exact two-way within
transform, two-way fixed effects with firm-clustered errors, firm random effects and two-way
fixed effects by alternating projections.

Every pass over rows is a distributed aggregate of cross-products; only matrices sized by the
number of regressors (k) or periods (T) reach the driver, where NumPy solves them. Coefficients
go back into the next pass as literals, so residuals, hat values and scores are plain
code-generated column expressions. Per-entity quantities come from grouped aggregates joined
back on the entity key (adaptive execution splits a skewed firm on the row side), never from a
window that would put one firm's rows on one task.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions.distributions import normal_two_sided, student_t_two_sided
from ..session import materialize


class NotEstimable(ValueError):
    """The rows don't determine the model: too few of them, or collinear or absorbed regressors."""


@dataclass
class Fit:
    """A fitted model: coefficients in display order plus the statistics the reports need."""
    terms: list
    positions: list
    estimate: np.ndarray
    std_error: np.ndarray
    t_stat: np.ndarray
    p_value: np.ndarray
    nobs: int
    df_resid: int
    r2: float | None = None
    extra: dict = field(default_factory=dict)

    def coef(self, term: str):
        return float(self.estimate[self.terms.index(term)]) if term in self.terms else None

    def rows(self):
        return [(t, int(p), _f(b), _f(s), _f(z), _f(q)) for t, p, b, s, z, q in zip(
            self.terms, self.positions, self.estimate, self.std_error, self.t_stat, self.p_value)]

    def to_frame(self, spark) -> DataFrame:
        schema = ("term string, position int, estimate double, std_error double, "
                  "t_stat double, p_value double")
        return spark.createDataFrame(self.rows(), schema)


def _f(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def _sym_index(k: int):
    return [(a, b) for a in range(k) for b in range(a, k)]


def _sym_from(values: dict, k: int, prefix: str) -> np.ndarray:
    m = np.zeros((k, k))
    for a, b in _sym_index(k):
        m[a, b] = m[b, a] = values[f"{prefix}{a}_{b}"]
    return m


def _scaled_inverse(m: np.ndarray, max_condition: float = 1e12) -> np.ndarray:
    """Inverse of a symmetric positive-definite matrix after scaling to unit diagonal. Refuses
    a matrix whose scaled condition number exceeds ``max_condition`` (collinear regressors)."""
    d = np.sqrt(np.diag(m))
    if np.any(d == 0):
        raise NotEstimable("a regressor has no variation")
    scaled = m / np.outer(d, d)
    if np.linalg.cond(scaled) > max_condition:
        raise NotEstimable("the regressors are collinear")
    return np.linalg.inv(scaled) / np.outer(d, d)


def _products(cols: list[Column], prefix: str) -> list[Column]:
    """Sums of all pairwise products of the given expressions (upper triangle)."""
    return [F.sum(cols[a] * cols[b]).alias(f"{prefix}{a}_{b}") for a, b in _sym_index(len(cols))]


def _p_values(t: np.ndarray, df: float | None) -> np.ndarray:
    if df is None:
        return np.array([normal_two_sided(float(v)) for v in t])
    return np.array([student_t_two_sided(float(v), float(df)) for v in t])


# --------------------------------------------------------------------------- pooled OLS / HC3

def pooled_ols(df: DataFrame, y: str, xs: list[str], cov_type: str = "hc3") -> Fit:
    """Least squares of ``y`` on a constant and ``xs``. Two passes: centred cross-products
    (``avg`` and ``covar_pop``, numerically stable), then residuals and hat values
    ``h = 1/n + d' Sxx^-1 d`` (``d`` the centred regressors) for the HC3 sandwich
    ``B [sum x x' e^2 / (1 - h)^2] B``. P-values use the normal distribution under the robust
    covariance; ``cov_type="unadjusted"`` gives classical errors with Student t."""
    cols = [y, *xs]
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[a], cols[b]).alias(f"c{a}_{b}") for a, b in _sym_index(len(cols))]
    row = df.agg(*aggs).first().asDict()
    n = int(row["n"])
    if n <= k + 1:
        raise NotEstimable("not enough observations")
    means = np.array([row[f"m{i}"] for i in range(len(cols))])
    cov = _sym_from(row, len(cols), "c") * n
    sxx, sxy, syy = cov[1:, 1:], cov[1:, 0], cov[0, 0]
    sxx_inv = _scaled_inverse(sxx)
    slopes = sxx_inv @ sxy
    xbar, ybar = means[1:], means[0]
    d = [F.col(c) - F.lit(float(m)) for c, m in zip(xs, xbar)]
    resid = (F.col(y) - F.lit(float(ybar))) - sum(
        (F.lit(float(b)) * dj for b, dj in zip(slopes, d)), F.lit(0.0))
    hat = F.lit(1.0 / n) + sum((F.lit(float(sxx_inv[a, b]) * (1.0 if a == b else 2.0)) * d[a] * d[b]
                                for a, b in _sym_index(k)), F.lit(0.0))
    z = [F.lit(1.0)] + d
    w = (resid * resid) / ((F.lit(1.0) - hat) * (F.lit(1.0) - hat))
    second = df.select(*[zj.alias(f"z{i}") for i, zj in enumerate(z)],
                       resid.alias("e"), w.alias("w"))
    zc = [F.col(f"z{i}") for i in range(k + 1)]
    meat_aggs = [F.sum(F.col("w") * zc[a] * zc[b]).alias(f"M{a}_{b}") for a, b in _sym_index(k + 1)]
    meat_aggs += [F.sum(F.col("e") * F.col("e")).alias("ssr")]
    mrow = second.agg(*meat_aggs).first().asDict()
    ssr = float(mrow["ssr"])
    # Coefficients in the centred basis z = [1, x - xbar]: Z'Z = diag(n, Sxx).
    ztz_inv = np.zeros((k + 1, k + 1))
    ztz_inv[0, 0] = 1.0 / n
    ztz_inv[1:, 1:] = sxx_inv
    if cov_type == "hc3":
        meat = _sym_from(mrow, k + 1, "M")
        v_z = ztz_inv @ meat @ ztz_inv
        df_t = None
    elif cov_type == "unadjusted":
        v_z = ztz_inv * (ssr / (n - k - 1))
        df_t = n - k - 1
    else:
        raise ValueError(f"unknown covariance {cov_type!r}")
    c = np.eye(k + 1)
    c[0, 1:] = -xbar
    gamma = np.concatenate([[ybar], slopes])
    beta = c @ gamma
    v = c @ v_z @ c.T
    se = np.sqrt(np.diag(v))
    t = beta / se
    return Fit(terms=["Intercept", *xs], positions=list(range(k + 1)), estimate=beta,
               std_error=se, t_stat=t, p_value=_p_values(t, df_t), nobs=n,
               df_resid=n - k - 1, r2=float(1.0 - ssr / syy), extra={"ssr": ssr})


# --------------------------------------------------------------------- two-way within transform

@dataclass
class WithinResult:
    frame: DataFrame
    nobs: int
    entities: int
    periods: int
    rank_deficit: int
    absorbed: int | None = None  # rank of all dummies, where they are not one for each entity and period
    levels: list = field(default_factory=list)  # the periods, in the order of `period_inverse`
    period_inverse: np.ndarray | None = None  # turns sums of entity-demeaned values by period into effects


def within_transform(df: DataFrame, cols: list[str], entity: str, period: str,
                     rcond: float = 1e-12, keep: tuple = ()) -> WithinResult:
    """Residuals of every column's least-squares projection on entity and period dummies,
    exact for unbalanced panels (Wansbeek and Kapteyn):

    * ``P``: per (entity, period) row counts and sums (a partial aggregate);
    * entity means ``m``, the period sums ``b`` of entity-demeaned values and
      ``A = diag(n_t) - sum_i c_i c_i' / T_i`` from ``P`` (``c_i`` the entity's period counts,
      pivoted so ``A`` is one aggregate of T(T+1)/2 sums);
    * period effects ``g = pinv(A) b`` on the driver (T x T);
    * ``z - (m_i - mean of g over the entity's rows) - g_t``, one join on the entity key.

    Columns named in ``keep`` are also passed on as they are, as ``raw_<name>``."""
    z = [F.col(c).cast("double") for c in cols]
    cells = (df.groupBy(entity, period)
             .agg(F.count(F.lit(1)).alias("c"), *[F.sum(zj).alias(f"s{j}") for j, zj in enumerate(z)])
             .persist())
    try:
        periods = sorted(r[0] for r in cells.select(period).distinct().collect())
        tcount = len(periods)
        ent = cells.groupBy(entity).agg(F.sum("c").alias("T"),
                                        *[F.sum(f"s{j}").alias(f"S{j}") for j in range(len(cols))])
        ent = ent.select(entity, "T", *[(F.col(f"S{j}") / F.col("T")).alias(f"m{j}")
                                        for j in range(len(cols))])
        joined = cells.join(ent, entity)
        bt = joined.groupBy(period).agg(
            F.sum("c").alias("n_t"),
            *[F.sum(F.col(f"s{j}") - F.col("c") * F.col(f"m{j}")).alias(f"b{j}")
              for j in range(len(cols))]).collect()
        pos = {p: i for i, p in enumerate(periods)}
        b = np.zeros((tcount, len(cols)))
        n_t = np.zeros(tcount)
        for r in bt:
            i = pos[r[period]]
            n_t[i] = r["n_t"]
            b[i] = [r[f"b{j}"] for j in range(len(cols))]
        wide = cells.groupBy(entity).pivot(period, periods).agg(F.first("c"))
        wide = wide.join(ent.select(entity, "T"), entity)
        cvec = [F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("double") for p in periods]
        aggs = [F.sum(cvec[a] * cvec[c] / F.col("T")).alias(f"q{a}_{c}")
                for a, c in _sym_index(tcount)]
        aggs += [F.count(F.lit(1)).alias("N")]
        qrow = wide.agg(*aggs).first().asDict()
        q = _sym_from(qrow, tcount, "q")
        amat = np.diag(n_t) - q
        inverse = np.linalg.pinv(amat, rcond=rcond, hermitian=True)
        gamma = inverse @ b
        rank = np.linalg.matrix_rank(amat, tol=rcond * max(1.0, np.abs(amat).max()))
        gmaps = [F.create_map(*[x for p, gval in zip(periods, gamma[:, j])
                                for x in (F.lit(p), F.lit(float(gval)))]) for j in range(len(cols))]
        gbar = cells.groupBy(entity).agg(
            *[F.sum(F.col("c") * gmaps[j][F.col(period)]).alias(f"G{j}") for j in range(len(cols))])
        offsets = ent.join(gbar, entity).select(
            entity, *[(F.col(f"m{j}") - F.col(f"G{j}") / F.col("T")).alias(f"o{j}")
                      for j in range(len(cols))])
        offsets = materialize(offsets, "entity_offsets")
        nobs = int(n_t.sum())
        entities = int(qrow["N"])
    finally:
        cells.unpersist()
    raw = {f"raw_{c}": F.col(c) for c in keep}
    rows = df.select(entity, period, *[zj.alias(c) for zj, c in zip(z, cols)],
                     *[value.alias(name) for name, value in raw.items()]).join(offsets, entity)
    out = rows.select(entity, period, *raw, *[
        (F.col(c) - F.col(f"o{j}") - gmaps[j][F.col(period)]).alias(c) for j, c in enumerate(cols)])
    return WithinResult(out, nobs, entities, tcount, (tcount - 1) - int(rank), levels=periods,
                        period_inverse=inverse)


def _check_absorbed(df: DataFrame, xs: list[str], within_ss: np.ndarray, tol: float = 1e-10):
    raw = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.var_pop(c).alias(c) for c in xs]).first().asDict()
    n = raw["_rows"]
    for j, c in enumerate(xs):
        total = (raw[c] or 0.0) * n
        if total == 0 or within_ss[j] <= tol * total:
            raise NotEstimable(f"regressor {c!r} is absorbed by the fixed effects")


def twfe_clustered(df: DataFrame, y: str, xs: list[str], entity: str, period: str,
                   within: WithinResult | None = None, scale: str = "n_over_df") -> Fit:
    """Two-way fixed effects: least squares of the within-transformed ``y`` on the
    within-transformed ``xs`` (no constant), equal to a regression with a dummy for every
    entity and period. Errors are clustered by entity: with scores ``s_i = sum x e`` over the
    entity's rows, ``V = c B (sum_i s_i s_i') B`` with ``c = n / df`` and
    ``df = n - k - (N + T - 1)``; p-values use Student t with ``df``. R-squared is measured
    after removing both effects. ``scale="stata"`` uses ``N/(N-1) (n-1)/(n-k-T)`` instead."""
    within = within or within_transform(df, [y, *xs], entity, period)
    w = within.frame
    k = len(xs)
    if not within.nobs:
        raise NotEstimable("not enough observations")
    cols = [F.col(y), *[F.col(c) for c in xs]]
    row = w.agg(*_products(cols, "p")).first().asDict()
    mat = _sym_from(row, k + 1, "p")
    xx, xy, yy = mat[1:, 1:], mat[1:, 0], mat[0, 0]
    _check_absorbed(df, xs, np.diag(xx))
    bmat = _scaled_inverse(xx)
    beta = bmat @ xy
    resid = F.col(y) - sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, xs)), F.lit(0.0))
    scores = w.select(entity, resid.alias("e"), *[F.col(c) for c in xs]).groupBy(entity).agg(
        F.sum(F.col("e") * F.col("e")).alias("ssr"),
        *[F.sum(F.col(c) * F.col("e")).alias(f"s{j}") for j, c in enumerate(xs)])
    srow = scores.agg(F.sum("ssr").alias("ssr"), F.count(F.lit(1)).alias("N"),
                      *_products([F.col(f"s{j}") for j in range(k)], "S")).first().asDict()
    meat = _sym_from(srow, k, "S")
    n, big_n, tcount = within.nobs, int(srow["N"]), within.periods
    dof = n - k - (within.absorbed or big_n + tcount - 1)
    if dof <= 0:
        raise NotEstimable("no residual degrees of freedom")
    if scale == "n_over_df":
        c = n / dof
    elif scale == "stata":
        c = big_n / (big_n - 1) * (n - 1) / (n - k - tcount)
    else:
        raise ValueError(f"unknown scale {scale!r}")
    if within.rank_deficit > 0:
        warnings.warn(f"the panel is not connected ({within.rank_deficit} extra period "
                      "effect(s) absorbed); residual degrees of freedom assume a connected panel",
                      stacklevel=2)
    v = c * bmat @ meat @ bmat
    se = np.sqrt(np.diag(v))
    t = beta / se
    ssr = float(srow["ssr"])
    return Fit(terms=list(xs), positions=list(range(1, k + 1)), estimate=beta, std_error=se,
               t_stat=t, p_value=_p_values(t, dof), nobs=n, df_resid=dof,
               r2=float(1.0 - ssr / yy), extra={"ssr": ssr, "entities": big_n, "periods": tcount,
                                         "rank_deficit": within.rank_deficit})


# ------------------------------------------------------------------------------ random effects

def random_effects(df: DataFrame, y: str, xs: list[str], entity: str,
                   intercept: bool = False) -> Fit:
    """Firm random effects (Swamy-Arora variance components), no period effects.

    ``s2e = SSR_within / (n - k - N + 1)``; ``s2u = max(0, SSR_between / (N - k) - s2e / Tbar)``
    with the between regression on one row per entity and ``Tbar`` the harmonic mean of rows
    per entity; ``theta_i = 1 - sqrt(s2e / (T_i s2u + s2e))``; then least squares of
    ``y - theta_i ybar_i`` on ``x - theta_i xbar_i`` (and ``1 - theta_i`` with ``intercept``).
    Because within deviations sum to zero per entity, the quasi-demeaned cross-products are
    ``W + sum_i T_i (1 - theta_i)^2 zbar_i zbar_i'``: one row pass for ``W`` and entity-level
    aggregates for the rest. Standard errors are the classical ones of the final regression."""
    cols = [y, *xs]
    k = len(xs) + (1 if intercept else 0)
    ent = df.groupBy(entity).agg(F.count(F.lit(1)).alias("T"),
                                 *[F.avg(c).alias(f"m{j}") for j, c in enumerate(cols)])
    ent = materialize(ent, "entity_means")
    dev = df.select(entity, *cols).join(ent, entity).select(
        *[(F.col(c) - F.col(f"m{j}")).alias(f"d{j}") for j, c in enumerate(cols)])
    wrow = dev.agg(F.count(F.lit(1)).alias("n"),
                   *_products([F.col(f"d{j}") for j in range(len(cols))], "W")).first().asDict()
    n = int(wrow["n"])
    wmat = _sym_from(wrow, len(cols), "W")
    wxx, wxy, wyy = wmat[1:, 1:], wmat[1:, 0], wmat[0, 0]
    bw = _scaled_inverse(wxx) @ wxy
    ssr_w = float(wyy - bw @ wxy)
    mcols = [F.col(f"m{j}") for j in range(len(cols))]
    between_x = ([F.lit(1.0)] if intercept else []) + mcols[1:]
    brow = ent.agg(F.count(F.lit(1)).alias("N"), F.sum(F.lit(1.0) / F.col("T")).alias("invT"),
                   *_products([mcols[0], *between_x], "B")).first().asDict()
    big_n = int(brow["N"])
    bmat = _sym_from(brow, k + 1, "B")
    bb = _scaled_inverse(bmat[1:, 1:]) @ bmat[1:, 0]
    ssr_b = float(bmat[0, 0] - bb @ bmat[1:, 0])
    s2e = ssr_w / (n - k - big_n + 1)
    tbar = big_n / float(brow["invT"])
    s2u = max(0.0, ssr_b / (big_n - k) - s2e / tbar)
    theta = F.lit(1.0) - F.sqrt(F.lit(s2e) / (F.col("T") * F.lit(s2u) + F.lit(s2e)))
    weight = F.col("T") * (F.lit(1.0) - theta) * (F.lit(1.0) - theta)
    zbar = [mcols[0], *between_x]
    qrow = ent.agg(*[F.sum(weight * zbar[a] * zbar[b]).alias(f"Q{a}_{b}")
                     for a, b in _sym_index(k + 1)]).first().asDict()
    qmat = _sym_from(qrow, k + 1, "Q")
    full = qmat.copy()
    off = 1 if intercept else 0
    # Add the within cross-products (the constant has no within variation).
    idx = [0] + [off + 1 + j for j in range(len(xs))]
    for a_i, a in enumerate(idx):
        for b_i, b in enumerate(idx):
            full[a, b] += wmat[a_i, b_i]
    xx, xy, yy = full[1:, 1:], full[1:, 0], full[0, 0]
    binv = _scaled_inverse(xx)
    beta = binv @ xy
    ssr = float(yy - beta @ xy)
    dof = n - k
    se = np.sqrt(np.diag(binv * (ssr / dof)))
    t = beta / se
    terms = (["Intercept"] if intercept else []) + list(xs)
    positions = ([0] if intercept else []) + list(range(1, len(xs) + 1))
    return Fit(terms=terms, positions=positions, estimate=beta, std_error=se, t_stat=t,
               p_value=_p_values(t, dof), nobs=n, df_resid=dof, r2=None,
               extra={"sigma2_e": s2e, "sigma2_u": s2u, "entities": big_n, "within_slopes": bw,
                      "within_products": wxx, "products": xx})


# ------------------------------------------------------------------- fixed effects by group

def _group_effects(totals: dict, periods: list, size: int) -> dict:
    """One group's period effects, as lists by period, from its entities' summed counts."""
    n_t = np.array([totals[f"n{a}"] for a in range(len(periods))])
    b = np.array([[totals[f"b{a}_{j}"] for j in range(size)] for a in range(len(periods))])
    a = np.diag(n_t) - _sym_from(totals, len(periods), "q")
    effects = np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ b
    return dict(zip(periods, effects.tolist()))


def twfe_by_group(df: DataFrame, y: str, xs: list[str], group: str, entity: str,
                  period: str) -> DataFrame:
    """``twfe_clustered`` for the rows of every non-null ``group`` alone, all groups at once.

    Returns ``group``, ``rows``, ``entities``, ``term``, ``estimate``, ``std_error`` and ``p_value``,
    one row per group and regressor. The last three are null where a group has fewer than two
    entities, no residual degrees of freedom, or regressors that the effects absorb or that are
    collinear without them.

    Rows are reduced by entity, so the size of a group doesn't matter. Each group's k x k and
    T x T sums are solved on the driver, which suits groups like countries or industries."""
    cols, k, spark = [y, *xs], len(xs), df.sparkSession
    df = df.where(F.col(group).isNotNull()).select(
        F.col(group).alias("_group"), F.col(entity).alias("_entity"), F.col(period).alias("_period"),
        *[F.col(c).cast("double").alias(f"z{j}") for j, c in enumerate(cols)])
    z = [F.col(f"z{j}") for j in range(k + 1)]
    cells = df.groupBy("_group", "_entity", "_period").agg(
        F.count("*").alias("c"), *[F.sum(v).alias(f"s{j}") for j, v in enumerate(z)])
    ent = materialize(cells.groupBy("_group", "_entity").agg(
        F.sum("c").alias("T"), *[(F.sum(f"s{j}") / F.sum("c")).alias(f"m{j}") for j in range(k + 1)],
        F.map_from_entries(F.collect_list(F.struct("_period", F.struct(
            "c", *[f"s{j}" for j in range(k + 1)])))).alias("cells")), "group_entities")
    periods = sorted(r[0] for r in ent.select(F.explode(F.map_keys("cells"))).distinct().collect())

    def cell(p, name: str) -> Column:
        return F.coalesce(F.col("cells")[F.lit(p)][name], F.lit(0)).cast("double")

    counts = ent.select("_group", "T", *[cell(p, "c").alias(f"c{a}") for a, p in enumerate(periods)], *[
        (cell(p, f"s{j}") - cell(p, "c") * F.col(f"m{j}")).alias(f"d{a}_{j}")
        for a, p in enumerate(periods) for j in range(k + 1)])
    totals = {r["_group"]: r.asDict() for r in counts.groupBy("_group").agg(
        F.count("*").alias("N"), F.sum("T").alias("n"),
        *[F.sum(f"c{a}").alias(f"n{a}") for a in range(len(periods))],
        *[F.sum(F.col(f"c{a}") * F.col(f"c{b}") / F.col("T")).alias(f"q{a}_{b}")
          for a, b in _sym_index(len(periods))],
        *[F.sum(f"d{a}_{j}").alias(f"b{a}_{j}")
          for a in range(len(periods)) for j in range(k + 1)]).collect()}
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    effects = spark.createDataFrame(
        [(g, _group_effects(t, periods, k + 1)) for g, t in totals.items()],
        f"_group {types['_group']}, effects map<{types['_period']}, array<double>>")

    def mean_effect(j: int) -> Column:
        """Mean of the period effects over the entity's rows."""
        return F.aggregate(F.map_entries("cells"), F.lit(0.0), lambda total, x: total
                           + x["value"]["c"] * F.col("effects")[x["key"]][j]) / F.col("T")

    offsets = ent.join(effects, "_group").select("_group", "_entity", "effects", *[
        (F.col(f"m{j}") - mean_effect(j)).alias(f"o{j}") for j in range(k + 1)])
    within = df.join(offsets, ["_group", "_entity"]).select("_group", "_entity", *[
        (v - F.col(f"o{j}") - F.col("effects")[F.col("_period")][j]).alias(f"z{j}")
        for j, v in enumerate(z)])
    products = materialize(within.groupBy("_group", "_entity").agg(*_products(z, "p")), "group_products")
    names = [f"p{a}_{b}" for a, b in _sym_index(k + 1)]
    sums = {r["_group"]: r.asDict() for r in
            products.groupBy("_group").agg(*[F.sum(n).alias(n) for n in names]).collect()}
    spread = {r["_group"]: r[1:] for r in
              df.groupBy("_group").agg(*[F.var_pop(v) for v in z[1:]]).collect()}
    solved = {}
    for g, t in totals.items():
        mat = _sym_from(sums[g], k + 1, "p")
        t["df"] = t["n"] - k - (t["N"] + sum(t[f"n{a}"] > 0 for a in range(len(periods))) - 1)
        varies = all(mat[j + 1, j + 1] > 1e-10 * v * t["n"] for j, v in enumerate(spread[g]))
        if t["N"] >= 2 and t["df"] >= 1 and varies:
            try:
                inverse = _scaled_inverse(mat[1:, 1:])
            except ValueError:
                continue
            solved[g] = inverse, inverse @ mat[1:, 0]
    slopes = spark.createDataFrame([(g, beta.tolist()) for g, (_, beta) in solved.items()],
                                   f"_group {types['_group']}, beta array<double>")
    scores = products.join(slopes, "_group").select("_group", *[
        (F.col(f"p0_{j}") - sum((F.col("beta")[i - 1] * F.col(f"p{min(i, j)}_{max(i, j)}")
                                 for i in range(1, k + 1)), F.lit(0.0))).alias(f"s{j}")
        for j in range(1, k + 1)])
    meats = {r["_group"]: _sym_from(r.asDict(), k, "S") for r in scores.groupBy("_group").agg(
        *_products([F.col(f"s{j}") for j in range(1, k + 1)], "S")).collect()}
    found = []
    for g, t in totals.items():
        fitted = [(None, None, None)] * k
        if g in solved:
            inverse, beta = solved[g]
            error = np.sqrt(np.diag(t["n"] / t["df"] * inverse @ meats[g] @ inverse))
            with np.errstate(divide="ignore", invalid="ignore"):
                fitted = [*zip(map(_f, beta), map(_f, error), map(_f, _p_values(beta / error, t["df"])))]
        found += [(g, int(t["n"]), int(t["N"]), x, *values) for x, values in zip(xs, fitted)]
    return spark.createDataFrame(found, f"`{group}` {types['_group']}, rows long, entities long, "
                                 "term string, estimate double, std_error double, p_value double")


# -------------------------------------------------------------------- alternating projections

def alternating_projections(df: DataFrame, cols: list[str], entity: str, period: str,
                            tol: float = 1e-10, max_iter: int = 1_000):
    """Two-way demeaning by removing entity and period means until another round of both would change
    no value by more than ``tol``; for panels whose number of periods makes a T x T solve impractical.

    Plain rounds converge slowly where few entities link the periods. Each round's change therefore
    steers the next step by conjugate gradients, which need far fewer rounds.

    The rows never move during the iterations. Each entity's (period, count, sums) cells are
    gathered once into one row per entity (bounded by its number of periods, not rows); an
    iteration is then one narrow pass over them plus one tiny aggregate by period. Periods are numbered
    from 1, and their effects travel as one array literal per column, so neither the plan nor the cost
    of a look-up grows with the number of periods. Returns the transformed frame and the pass count;
    raises if ``max_iter`` passes are not enough."""
    J = len(cols)
    z = [F.col(c).cast("double") for c in cols]
    spark = df.sparkSession
    cells = df.groupBy(entity, period).agg(
        F.count(F.lit(1)).alias("c"), *[F.sum(zj).alias(f"s{j}") for j, zj in enumerate(z)])
    tot = cells.groupBy(period).agg(F.sum("c").alias("n"), *[
        F.sum(f"s{j}").alias(f"S{j}") for j in range(J)]).orderBy(period).collect()
    index = F.broadcast(spark.createDataFrame(
        [(r[period], i) for i, r in enumerate(tot, 1)],
        StructType([df.schema[period], StructField("_place", IntegerType())])))
    ent = materialize(cells.join(index, period).groupBy(entity).agg(
        F.sum("c").alias("T"), *[F.sum(f"s{j}").alias(f"S{j}") for j in range(J)],
        F.collect_list(F.struct(F.col("_place").alias("t"), "c")).alias("cells")), "entity_cells")
    n_t = np.array([[float(r["n"])] for r in tot]).reshape(len(tot), 1)
    s_t = np.array([[float(r[f"S{j}"]) for j in range(J)] for r in tot]).reshape(len(tot), J)

    def mean_effects(effects: np.ndarray) -> list[Column]:
        """Mean of each column's period effects over the entity's rows."""
        return [F.aggregate(F.transform("cells", lambda x: x["c"] * F.get(F.lit(effects[:, j]), x["t"] - 1)),
                            F.lit(0.0), lambda a, x: a + x) / F.col("T") for j in range(J)]

    def by_period(of_entity: list[Column]) -> np.ndarray:
        """Sums over the rows of each period of values that belong to entities."""
        sums = np.zeros_like(s_t)
        for r in (ent.select(F.explode("cells").alias("x"), *[a.alias(f"a{j}") for j, a in enumerate(of_entity)])
                  .groupBy("x.t").agg(*[F.sum(F.col("x.c") * F.col(f"a{j}")).alias(f"s{j}") for j in range(J)])
                  .collect()):
            sums[r["t"] - 1] = [r[f"s{j}"] for j in range(J)]
        return sums

    gamma = np.zeros_like(s_t)
    left = s_t - by_period([F.col(f"S{j}") / F.col("T") for j in range(J)])
    step, last = np.zeros_like(s_t), np.ones(J)
    for iterations in range(1, max_iter + 1):
        change = left / n_t  # of the period effects, were entity and period means removed once more
        if np.abs(change).max(initial=0.0) <= tol:
            break
        size = (left * change).sum(0)
        step, last = change + step * size / last, np.where(size > 0, size, 1.0)
        turned = n_t * step - by_period(mean_effects(step))
        curved = (step * turned).sum(0)
        length = np.where(curved > 0, size / np.where(curved > 0, curved, 1.0), 0.0)
        gamma, left = gamma + length * step, left - length * turned
    else:
        raise RuntimeError(f"the means did not settle within {max_iter} passes")
    alphas = [(F.col(f"S{j}") / F.col("T") - mean).alias(f"a{j}") for j, mean in enumerate(mean_effects(gamma))]
    out = (df.select(entity, period, *[zj.alias(c) for zj, c in zip(z, cols)])
           .join(ent.select(entity, *alphas), entity).join(index, period))
    return out.select(entity, period, *[
        (F.col(c) - F.col(f"a{j}") - F.get(F.lit(gamma[:, j]), F.col("_place") - 1)).alias(c)
        for j, c in enumerate(cols)]), iterations


def slopes_from_within(frame: DataFrame, y: str, xs: list[str]) -> np.ndarray:
    """Least-squares slopes of transformed ``y`` on transformed ``xs`` (one aggregate)."""
    k = len(xs)
    row = frame.agg(*_products([F.col(y), *[F.col(c) for c in xs]], "p")).first().asDict()
    mat = _sym_from(row, k + 1, "p")
    return _scaled_inverse(mat[1:, 1:]) @ mat[1:, 0]
