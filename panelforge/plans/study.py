"""The study's three stages as operator chains, in the order that fixes its results.

* ``clean_panel``: newest snapshot -> exact de-duplication -> euro rows -> complete keys ->
  numeric repair of text columns -> integer years (NaN becomes NULL throughout);
* ``analysis_sample``: quality, size and SME filters -> ratios -> complete core variables ->
  winsorizing (pooled bounds over all those rows) -> interaction again -> firms with at least
  three rows;
* ``leverage_study``: one complete-case regression sample shared by pooled OLS with HC3
  errors, two-way fixed effects (with and without the interaction) clustered by firm and firm
  random effects, then the comparisons, verdicts and the side-by-side table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, StudyConfig
from ..operators import cleaning as C
from ..operators import features as V
from ..operators import inference as I
from ..operators import regression as R
from ..session import concurrently, materialize
from ..sources.pulls import newest_pull_records
from ..sources.tables import read_table


# ------------------------------------------------------------------------------------ inputs

def source_tables(spark: SparkSession, folder: str) -> dict:
    """The study's input tables in ``folder`` (lazy; each read prunes columns and filters)."""
    names = ["fundamentals", "pull_log", "source_columns", "model_specs", "hypotheses",
             "variable_labels"]
    return {n: read_table(spark, folder, n) for n in names}


def newest_snapshot_rows(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The rows that loading the newest snapshot yields, straight from the source table."""
    t = source_tables(spark, folder)
    return newest_pull_records(t["fundamentals"], t["pull_log"], cfg)


# ------------------------------------------------------------------------------- clean panel

@dataclass
class CleanSteps:
    """The frame after each cleaning step, for attrition and reports."""
    loaded: DataFrame
    deduplicated: DataFrame
    currency: DataFrame
    keyed: DataFrame
    panel: DataFrame


def clean_steps(raw: DataFrame, cfg: StudyConfig = DEFAULT,
                stored: DataFrame | None = None) -> CleanSteps:
    """The cleaning steps of loaded rows; ``stored`` is their de-duplicated form if a table already
    holds it."""
    df = C.normalize_columns(raw)
    dedup = C.drop_exact_duplicates(df) if stored is None else stored
    cur = C.filter_currency(dedup, cfg.currency_col, cfg.currency) if cfg.currency_col in dedup.columns else dedup
    keyed = C.drop_incomplete(cur, [cfg.entity, cfg.period])
    typed = keyed.drop(cfg.snapshot_col) if cfg.snapshot_col in keyed.columns else keyed
    typed = C.coerce_numeric(typed, cfg.protected)
    typed = C.cast_period(typed, cfg.period)
    panel = C.nan_to_null_all(typed)
    return CleanSteps(df, dedup, cur, keyed, panel)


def clean_panel(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """De-duplicated, typed, single-currency firm-year panel (unsorted; sort on write)."""
    return clean_steps(raw, cfg).panel


# --------------------------------------------------------------------------- analysis sample

class SampleSteps:
    """The frame after each step from clean panel to analysis sample. Nothing runs before it is
    asked for: the filters and ratios are plain projections of the panel, and only the steps from
    winsorizing on compute the bounds, once."""

    def __init__(self, panel: DataFrame, cfg: StudyConfig = DEFAULT):
        self.panel, self.cfg = panel, cfg

    @cached_property
    def quality(self) -> DataFrame:
        return C.filter_quality(self.panel, dict(self.cfg.quality_above))

    @cached_property
    def min_size(self) -> DataFrame:
        return C.filter_min_size(self.quality, self.cfg.min_size_col, self.cfg.min_size)

    @cached_property
    def sme(self) -> DataFrame:
        cfg = self.cfg
        return C.filter_sme(self.min_size, cfg.sme_staff_col, cfg.sme_max_staff,
                            cfg.sme_assets_col, cfg.sme_max_assets, cfg.sme_combine)

    @cached_property
    def ratios(self) -> DataFrame:
        return add_study_ratios(self.sme, self.cfg)

    @cached_property
    def core(self) -> DataFrame:
        return C.drop_incomplete(self.ratios, self.cfg.core_vars)

    @cached_property
    def bounds(self) -> dict:
        cfg = self.cfg
        return V.winsor_bounds(self.core, cfg.winsor_vars, cfg.winsor_lower, cfg.winsor_upper)

    @cached_property
    def winsorized(self) -> DataFrame:
        cfg = self.cfg
        return V.add_interaction(V.winsorize(self.core, cfg.winsor_vars, bounds=self.bounds),
                                 cfg.interaction, cfg.main, cfg.moderator)

    @cached_property
    def sample(self) -> DataFrame:
        return C.filter_min_obs(self.winsorized, self.cfg.entity, self.cfg.period, self.cfg.min_obs)


def add_study_ratios(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """roa = ib / at; zero-filled leverage, capex intensity and cash ratio; ln_at; interaction."""
    df = V.add_ratio(df, cfg.outcome, cfg.income, cfg.assets)
    df = V.add_zero_filled_ratios(df, dict(cfg.zero_filled), cfg.assets)
    df = V.add_log(df, cfg.moderator, cfg.assets)
    df = V.add_interaction(df, cfg.interaction, cfg.main, cfg.moderator)
    order = [c for c in df.columns if c not in (cfg.outcome, cfg.main, cfg.moderator,
                                                cfg.interaction, *cfg.zero_filled)]
    order += [cfg.outcome, cfg.main, cfg.moderator, cfg.interaction,
              *[c for c in cfg.zero_filled if c != cfg.main]]
    return df.select(*order)


def analysis_sample(panel: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return SampleSteps(panel, cfg).sample


def all_currency_sample(panel: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Small firms of a panel in any currency, with winsorized ratios. No step compares an amount of
    money with a fixed limit, so the currency of a firm's accounts doesn't matter."""
    kept = C.filter_quality(panel, dict.fromkeys(cfg.quality_above, 0.0)).where(
        F.col(cfg.sme_staff_col) < cfg.sme_max_staff)
    ratios = V.add_zero_filled_ratios(V.add_ratio(kept, cfg.outcome, cfg.income, cfg.assets),
                                      dict(cfg.zero_filled), cfg.assets)
    ratios = materialize(C.drop_incomplete(ratios, [cfg.outcome]), "ratios")
    bounds = V.winsor_bounds(ratios, cfg.winsor_vars, cfg.winsor_lower, cfg.winsor_upper)
    return C.filter_min_obs(V.winsorize(ratios, cfg.winsor_vars, bounds=bounds), cfg.entity,
                            cfg.period, cfg.min_obs)


def regression_sample(sample: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Complete cases of every regression variable; the interaction is formed if absent."""
    s = V.add_interaction(sample, cfg.interaction, cfg.main, cfg.moderator, if_absent=True)
    return C.drop_incomplete(s, cfg.regression_vars)


# ---------------------------------------------------------------------------- model fitting

@dataclass
class ModelSpec:
    model_id: int
    label: str
    outcome: str
    regressors: list
    intercept: bool
    entity_effects: str
    time_effects: bool
    cov_type: str
    in_table: bool


def model_specs(df: DataFrame) -> dict:
    """The model setup table (a handful of rows) as specs keyed by model id."""
    return {int(r.model_id): ModelSpec(int(r.model_id), r.label, r.outcome, list(r.regressors),
                                       bool(r.intercept), r.entity_effects, bool(r.time_effects),
                                       r.cov_type, bool(r.in_table))
            for r in df.collect()}


@dataclass
class StudyContext:
    """A regression sample shared by all fits, with the two-way transform computed once."""
    sample: DataFrame
    cfg: StudyConfig
    _within: object = None
    _within_cols: tuple = ()

    def within(self, cols):
        cols = tuple(cols)
        if self._within is None or not set(cols) <= set(self._within_cols):
            self._within = R.within_transform(self.sample, list(cols), self.cfg.entity,
                                              self.cfg.period)
            self._within.frame = materialize(self._within.frame, "within")
            self._within_cols = cols
        return self._within


def fit_model(ctx: StudyContext, spec: ModelSpec) -> R.Fit:
    """Dispatch one model spec to its estimator."""
    cfg = ctx.cfg
    if spec.entity_effects == "none" and not spec.time_effects:
        if not spec.intercept:
            raise ValueError("pooled least squares is fitted with a constant")
        return R.pooled_ols(ctx.sample, spec.outcome, spec.regressors,
                            "hc3" if spec.cov_type == "hc3" else "unadjusted")
    if spec.entity_effects == "fixed" and spec.time_effects:
        if spec.cov_type != "clustered":
            raise ValueError("two-way fixed effects are fitted with firm-clustered errors")
        w = ctx.within([cfg.outcome, cfg.main, cfg.interaction, *cfg.controls])
        return R.twfe_clustered(ctx.sample, spec.outcome, spec.regressors, cfg.entity,
                                cfg.period, within=w)
    if spec.entity_effects == "random" and not spec.time_effects:
        return R.random_effects(ctx.sample, spec.outcome, spec.regressors, cfg.entity,
                                intercept=spec.intercept)
    raise ValueError(f"unsupported model setup for model {spec.model_id}")


def study_context(sample: DataFrame, cfg: StudyConfig = DEFAULT) -> StudyContext:
    reg = regression_sample(sample, cfg).select(cfg.entity, cfg.period, *cfg.regression_vars)
    return StudyContext(materialize(reg, "regression_sample"), cfg)


@dataclass
class StudyResult:
    fits: dict
    specs: dict
    coefficients: DataFrame
    statistics: DataFrame
    table: DataFrame
    fe_re: DataFrame | None = None
    ols_fe: DataFrame | None = None
    verdicts: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def table_effects(specs: dict, ids: list[int]) -> dict:
    """Firm FE, Year FE and Clustered SE rows of the side-by-side table."""
    def yes(flag: bool) -> str:
        return "Yes" if flag else "No"
    return {
        "Firm FE": {m: yes(specs[m].entity_effects == "fixed") for m in ids},
        "Year FE": {m: yes(specs[m].time_effects) for m in ids},
        "Clustered SE": {m: yes(specs[m].cov_type == "clustered") for m in ids},
    }


def table_models(specs: dict) -> list[int]:
    return sorted(m for m, s in specs.items() if s.in_table)


def fit_models(ctx: StudyContext, specs: dict, ids=None, parallel: int = 4) -> dict:
    """Fit the given models (all by default) on one shared sample.

    The two-way transform that the fixed-effects models share is computed once first; the
    fits themselves are independent, so up to ``parallel`` of them run as concurrent Spark
    jobs. Returns ``{model_id: Fit}``."""
    ids = sorted(specs) if ids is None else list(ids)
    cfg = ctx.cfg
    if any(specs[m].entity_effects == "fixed" for m in ids):
        ctx.within([cfg.outcome, cfg.main, cfg.interaction, *cfg.controls])
    fitted = concurrently([partial(fit_model, ctx, specs[m]) for m in ids], parallel)
    return dict(zip(ids, fitted))


def fit_table_models(ctx: StudyContext, specs: dict) -> dict:
    return fit_models(ctx, specs, table_models(specs))


def leverage_study(spark: SparkSession, sample: DataFrame, specs_df: DataFrame,
                   hypotheses: DataFrame | None = None, cfg: StudyConfig = DEFAULT) -> StudyResult:
    """All models on one shared sample, then the table, comparisons and verdicts."""
    specs = model_specs(specs_df)
    ctx = study_context(sample, cfg)
    fits = fit_models(ctx, specs)
    ids = table_models(specs)
    labels = {m: specs[m].label for m in specs}
    shown = {m: fits[m] for m in ids}
    coefs = I.coefficient_frame(spark, shown, labels)
    stats = I.fit_statistics(spark, shown, labels)
    terms = [cfg.main, cfg.interaction, *cfg.controls]
    table = I.regression_table(coefs, stats, terms, ids, table_effects(specs, ids))
    res = StudyResult(fits, specs, coefs, stats, table)
    fe_id = next((m for m in ids if specs[m].entity_effects == "fixed"
                  and cfg.interaction not in specs[m].regressors), None)
    re_id = next((m for m, s in specs.items() if s.entity_effects == "random"), None)
    ols_id = next((m for m in ids if specs[m].entity_effects == "none"), None)
    if fe_id is not None and re_id is not None:
        res.fe_re = I.fe_re_gap(spark, fits[fe_id], fits[re_id], cfg.main, cfg.fe_re_threshold)
    if fe_id is not None and ols_id is not None:
        res.ols_fe = I.ols_fe_gap(spark, fits[ols_id], fits[fe_id], cfg.main, cfg.ols_fe_threshold)
    if hypotheses is not None:
        all_coefs = I.coefficient_frame(spark, fits, labels)
        res.verdicts = I.hypothesis_verdicts(hypotheses, all_coefs)
    return res
