"""Runnable jobs of the leverage study, one function per report or stage.

Each job takes a Spark session and the folder holding the input tables
(``fundamentals``, ``pull_log``, ``source_columns``, ``model_specs``, ``hypotheses``,
``variable_labels`` as ``<folder>/<name>.parquet``) and returns a DataFrame. Jobs that also
write files (snapshots, the clean panel, CSV tables, manifests) write them into a new run folder
under the session's checkpoint folder (see ``panelforge.session``).
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import COMPLETENESS_COLUMNS, DEFAULT, PREVIEW_COLUMNS, RESTATED_ITEMS, StudyConfig
from ..functions.expressions import normalized_name, parse_numeric_text, round_half_even
from ..operators import cleaning as C
from ..operators import descriptives as D
from ..operators import features as V
from ..operators import inference as I
from ..operators import profiling as P
from ..operators import regression as R
from ..operators.bootstrap import REPLICATES, wild_cluster_p_value
from ..operators.dynamic import dynamic_panel, long_run_effect
from ..operators.history import value_history
from ..operators.imputation import impute, pooled
from ..operators.many_way import many_way_transform
from ..operators.quantiles import approx_quantiles, exact_quantiles
from ..operators.outliers import joint_outliers as mark_joint_outliers
from ..operators.quantile_regression import quantile_regression
from ..operators.restatements import pull_restatements as restatements
from ..operators.successions import successions
from ..operators.threshold import best_split, split_fits
from ..session import concurrently, job, materialize, run_folder
from ..sources import pulls as X
from ..sources import snapshot as SN
from ..sources.csv import read_table_csv, write_table_csv
from ..sources.tables import read_panel, table_path, write_panel
from ..streaming import estimates as EST
from ..streaming import incremental as INC
from . import study as S

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


class StudyRun:
    """Lazily built stages of one study run over one input folder; each stage is computed
    at most once per run and shared by the reports that need it."""

    def __init__(self, spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT,
                 loaded: DataFrame | None = None, narrow: bool = False, also: tuple = ()):
        """``narrow`` stores only the columns that the sample and its reports use, and those in ``also``."""
        self.spark, self.folder, self.cfg, self.narrow, self.also = spark, folder, cfg, narrow, also
        self.t = S.source_tables(spark, folder)
        self._loaded = loaded

    @cached_property
    def loaded(self) -> DataFrame:
        """The newest snapshot's rows: as given (read from snapshot files), or the same row
        set selected straight from the source table."""
        if self._loaded is not None:
            return self._loaded
        return S.newest_snapshot_rows(self.spark, self.folder, self.cfg)

    @cached_property
    def clean(self) -> S.CleanSteps:
        return S.clean_steps(self.loaded, self.cfg)

    @cached_property
    def panel(self) -> DataFrame:
        panel = self.clean.panel
        return materialize(panel.select(*self.cfg.study_columns, *self.also) if self.narrow else panel, "panel")

    def adopt(self, stage: str, table: DataFrame) -> DataFrame:
        """Use an already written table for the later stages of this run."""
        self.__dict__[stage] = table
        return table

    @cached_property
    def steps(self) -> S.SampleSteps:
        return S.SampleSteps(self.panel, self.cfg)

    @cached_property
    def unstored(self) -> S.SampleSteps:
        """The steps over the clean panel as a plan, for reports that read it once."""
        return S.SampleSteps(self.clean.panel, self.cfg)

    def write_sample(self, path: str) -> DataFrame:
        """Write the analysis sample to ``path``, where the later stages read it."""
        write_panel(self.steps.sample, path)
        return self.adopt("sample", read_panel(self.spark, path))

    @cached_property
    def sample(self) -> DataFrame:
        return materialize(self.steps.sample, "sample")

    @cached_property
    def specs(self) -> dict:
        return S.model_specs(self.t["model_specs"])

    @cached_property
    def ctx(self) -> S.StudyContext:
        return S.study_context(self.sample, self.cfg)

    def fit(self, model_id: int) -> R.Fit:
        return S.fit_model(self.ctx, self.specs[model_id])

    @cached_property
    def table_fits(self) -> dict:
        return S.fit_table_models(self.ctx, self.specs)

    @cached_property
    def labels(self) -> dict:
        return {m: s.label for m, s in self.specs.items()}

    @cached_property
    def variable_labels(self) -> list:
        return sorted(self.t["variable_labels"].collect(), key=lambda r: r.position)

    def describe_order(self) -> list:
        """The five described variables in display order."""
        pos = {r.variable: r.position for r in self.variable_labels}
        return sorted(self.cfg.describe_vars, key=lambda v: pos.get(v, 10 ** 6))


# ----------------------------------------------------------------------- extraction / snapshots

@job
def extract_standard_records(spark, folder):
    """Standard records of the newest pull, fiscal years 2015-2024, one partition per year."""
    run = StudyRun(spark, folder)
    return X.extract_standard_records(run.t["fundamentals"], cfg=run.cfg)


def _write_all_snapshots(run: StudyRun, files_per_year: int | None = 1) -> str:
    root = run_folder(run.spark, "snapshots")
    SN.write_snapshots(run.t["fundamentals"], root, run.t["source_columns"], run.cfg,
                       files_per_year)
    return root


def _load_newest(run: StudyRun, root: str) -> DataFrame:
    """Write the newest pull as a snapshot folder below ``root``, its years split by size, and load
    it. The paths of yearly files skipped as corrupt are written to ``<root>/_skipped``."""
    source, cfg = run.t["fundamentals"], run.cfg
    pull = X.newest_pull_id(source, cfg)
    records = X.standard_records(source.where(F.col(cfg.snapshot_col) == pull), cfg)
    SN.write_snapshot(records, root, pull, run.t["source_columns"], cfg, files_per_year=None)
    skipped: list[str] = []
    loaded = SN.read_latest_snapshot(run.spark, root, run.t["pull_log"], cfg, pull, skipped)
    run.spark.createDataFrame([(path,) for path in skipped], "path string").coalesce(1).write.csv(
        f"{root}/_skipped")
    return loaded.drop(SN.YEAR_KEY)


@job
def snapshot_write(spark, folder):
    """Write every pull as a snapshot folder (one file per fiscal year, source column list,
    manifest) and report rows and distinct firms per written file, read back from the files."""
    run = StudyRun(spark, folder)
    root = _write_all_snapshots(run)
    frames = []
    for name in SN.list_folders(spark, root):
        counts = SN.written_file_counts(spark, f"{root}/{name}", run.cfg)
        frames.append(counts.select(F.lit(name).alias("pull_id"),
                                    F.col(run.cfg.period).cast("int").alias("fyear"), "rows", "firms"))
    return X.union_by_name(frames)


@job
def snapshot_manifest(spark, folder):
    """Per pull: fiscal years loaded, first and last year, rows, firms and the filters."""
    run = StudyRun(spark, folder)
    return SN.snapshot_manifest(X.standard_records(run.t["fundamentals"], run.cfg), run.cfg).select(
        "pull_id", "years_loaded", "first_year", "last_year", "total_rows", "firms", "filters")


@job
def chunk_row_counts(spark, folder):
    """Per logged (pull, year): the outcome, the standard records of that year, and whether
    the count agrees with the outcome (rows when written, none otherwise)."""
    run = StudyRun(spark, folder)
    cfg = run.cfg
    counts = (X.standard_records(run.t["fundamentals"], cfg)
              .groupBy(cfg.snapshot_col, F.col(cfg.period).cast("int").alias("fyear"))
              .agg(F.count(F.lit(1)).cast("long").alias("rows")))
    log = run.t["pull_log"].select("pull_id", F.col("fyear").cast("int"), "status", "file_name")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    ok = F.when(F.col("status") == "ok", rows > 0).otherwise(rows == 0)
    return log.join(counts, ["pull_id", "fyear"], "left").select(
        "pull_id", "fyear", "status", "file_name", rows.alias("rows"), ok.alias("rows_per_file_ok"))


@job
def source_schema_sidecar(spark, folder):
    """Each pull's saved source column list with normalised names."""
    run = StudyRun(spark, folder)
    return SN.source_columns_sidecar(run.t["source_columns"]).select(
        "pull_id", "position", "name", "data_type", "nullable")


@job
def latest_snapshot_load(spark, folder):
    """Write the newest pull as a snapshot folder and load it: its yearly files that the pull log
    records as written, unioned by column name. Fails if that pull has no such rows."""
    return _load_newest(StudyRun(spark, folder), run_folder(spark, "snapshots"))


@job
def union_pulls_by_name(spark, folder):
    """Standard records of every pull, read back from each pull's snapshot folder and unioned
    by column name; each row keeps its pull."""
    run = StudyRun(spark, folder)
    root = _write_all_snapshots(run, files_per_year=None)
    cols = run.t["fundamentals"].columns
    return SN.read_all_snapshots(spark, root).select(*cols)


@job
def pull_restatements(spark, folder):
    """Firm-years that each pull added, dropped or restated against the pull before it."""
    run = StudyRun(spark, folder)
    return restatements(X.standard_records(run.t["fundamentals"], run.cfg),
                        run.t["pull_log"].where("status = 'ok'"), RESTATED_ITEMS)


@job
def firm_year_history(spark, folder):
    """When each value of every firm-year's accounts items was known, over all pulls. With
    ``operators.history``, the result gives the panel as it was known at any time."""
    run = StudyRun(spark, folder)
    return value_history(X.standard_records(run.t["fundamentals"], run.cfg),
                         run.t["pull_log"].where("status = 'ok'"), RESTATED_ITEMS)


@job
def firm_successions(spark, folder):
    """Firms that go on under a new identifier, by their names in all pulls. Firm effects would otherwise
    treat one firm as two."""
    run = StudyRun(spark, folder)
    return successions(X.standard_records(run.t["fundamentals"], run.cfg))


@job
def normalize_column_names(spark, folder):
    """Every distinct source column name, its normalised form, and whether another name of the
    same pull normalises to the same value."""
    sc = StudyRun(spark, folder).t["source_columns"]
    names = sc.select("pull_id", "column_name").distinct().withColumn(
        "normalized", normalized_name(F.col("column_name")))
    clash = names.groupBy("pull_id", "normalized").agg(
        F.countDistinct("column_name").alias("variants"))
    return (names.join(clash, ["pull_id", "normalized"])
            .groupBy("column_name", "normalized")
            .agg(F.max(F.col("variants") >= 2).alias("collides")))


# ------------------------------------------------------------------------------ clean panel

@job
def drop_exact_duplicates(spark, folder):
    """The newest snapshot with exact duplicate rows removed (values compared as loaded); the
    number of rows removed is written beside them."""
    out = run_folder(spark, "deduplicated")
    groups, columns = _row_copies(StudyRun(spark, folder))
    groups.write.parquet(f"{out}/rows")
    groups = spark.read.parquet(f"{out}/rows")
    _copies_removed(groups).coalesce(1).write.parquet(f"{out}/removed")
    return groups.select(columns)


def _row_copies(run: StudyRun) -> tuple[DataFrame, list[str]]:
    """The newest snapshot's distinct rows with their number of copies, and its own columns."""
    loaded = run.clean.loaded
    return loaded.groupBy(*loaded.columns).agg(F.count("*").alias("_copies")), loaded.columns


def _copies_removed(groups: DataFrame) -> DataFrame:
    before, after = F.coalesce(F.sum("_copies"), F.lit(0)), F.count("*")
    return groups.agg(before.alias("rows_before"), (before - after).alias("rows_removed"),
                      after.alias("rows_after"))


@job
def exact_duplicate_count(spark, folder):
    """Rows of the newest snapshot before and after exact duplicates are removed."""
    return _copies_removed(_row_copies(StudyRun(spark, folder))[0])


@job
def key_duplicate_count(spark, folder):
    """Surplus rows and affected keys of (gvkey, fyear) after exact de-duplication."""
    run = StudyRun(spark, folder)
    return C.count_key_duplicates(run.clean.deduplicated, (run.cfg.entity, run.cfg.period))


@job
def filter_currency(spark, folder):
    """Euro-reporting rows after exact de-duplication."""
    return StudyRun(spark, folder).clean.currency


@job
def distinct_currencies(spark, folder):
    """Rows per distinct reporting currency (exact text, NULL its own value) after
    de-duplication."""
    run = StudyRun(spark, folder)
    return P.value_counts(run.clean.deduplicated, run.cfg.currency_col).select("curcd", "rows")


@job
def coerce_numeric(spark, folder):
    """How each distinct R&D text of the newest snapshot converts to a number or NULL."""
    loaded = StudyRun(spark, folder).loaded
    texts = loaded.where(F.col("xrd").isNotNull()).select(F.col("xrd").alias("xrd_text")).distinct()
    return texts.select("xrd_text", parse_numeric_text(F.col("xrd_text")).alias("xrd"))


@job
def top_countries(spark, folder):
    """Fifteen most frequent headquarters countries among euro rows after de-duplication."""
    run = StudyRun(spark, folder)
    return P.top_values(run.clean.currency, run.cfg.country_col, 15, "rows")


@job
def clean_panel(spark, folder):
    """The clean panel: written sorted by (gvkey, fyear) with its cleaning manifest and
    key-duplicate report, and returned sorted."""
    run = StudyRun(spark, folder)
    out = run_folder(spark, "clean")
    _write_clean(run, out)
    return C.sort_panel(read_panel(spark, f"{out}/panel"), run.cfg.entity, run.cfg.period)


def _write_clean(run: StudyRun, out: str) -> DataFrame:
    """Write the sorted clean panel (which later stages of the run then read), its key-duplicate
    report and its manifest."""
    cfg = run.cfg
    panel_path = f"{out}/panel"
    distinct = materialize(run.clean.deduplicated, "deduplicated")
    run.adopt("clean", S.clean_steps(run.loaded, cfg, distinct))

    def panel():
        write_panel(C.sorted_for_write(run.clean.panel, cfg.entity, cfg.period), panel_path)

    def key_duplicates():
        C.count_key_duplicates(run.clean.deduplicated, (cfg.entity, cfg.period)).write.mode(
            "overwrite").parquet(f"{out}/key_duplicates")

    concurrently([panel, key_duplicates])
    run.adopt("panel", read_panel(run.spark, panel_path))
    manifest = _cleaning_manifest(run, panel_path)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out}/manifest")
    return manifest


def _cleaning_manifest(run: StudyRun, panel_path: str) -> DataFrame:
    cfg = run.cfg
    spark = run.spark
    panel = read_panel(spark, panel_path)
    pull = X.newest_pull_id(run.t["fundamentals"], cfg)
    files = run.loaded.select(F.col(cfg.period).cast("int")).distinct().count()
    size = SN.folder_bytes(spark, panel_path)
    ov = P.panel_overview(panel, cfg.entity, cfg.period, cfg.country_col, cfg.currency_col)
    return ov.select(F.lit(pull).alias("source_snapshot"), F.lit(files).cast("long").alias("files_read"),
                     "rows", "firms", "first_year", "last_year", "countries",
                     F.lit(cfg.currency).alias("currency_filter"),
                     F.current_timestamp().alias("run_at"),
                     F.lit(size).cast("long").alias("output_bytes"))


def _record_stream(run: StudyRun) -> DataFrame:
    """The record table's files as a stream. As a pattern, the path may name one file as well as a folder
    of part files."""
    return run.spark.readStream.schema(run.t["fundamentals"].schema).parquet(
        table_path(run.folder, "fundamentals").removesuffix("t") + "[t]")


@job
def clean_panel_incremental(spark, folder, state: str | None = None):
    """The clean panel rebuilt from pull records read as a stream: the record table's files
    are the stream source, each micro-batch is staged by pull, and once the stream is drained
    the newest pull's staged rows are cleaned. Returns the panel (unsorted).

    With a shared folder ``state``, a later call goes on where the last one stopped; without one,
    the job starts afresh."""
    run = StudyRun(spark, folder)
    schema = run.t["fundamentals"].schema
    state = state or run_folder(spark, "incremental")
    records = _record_stream(run)
    query = INC.start_incremental_clean(records, state, f"{state}/_checkpoint", run.cfg,
                                        available_now=True)
    query.awaitTermination()
    return INC.newest_clean_panel(spark, state, schema, run.t["pull_log"], run.cfg)


@job
def cleaning_manifest(spark, folder):
    """Write the clean panel and return the one-row manifest of that cleaning run."""
    run = StudyRun(spark, folder)
    out = run_folder(spark, "clean")
    _write_clean(run, out)
    return spark.read.parquet(f"{out}/manifest")


@job
def panel_overview(spark, folder):
    """Rows, columns, firms, first and last year, countries and currencies of the clean panel."""
    run = StudyRun(spark, folder)
    cfg = run.cfg
    return P.panel_overview(run.panel, cfg.entity, cfg.period, cfg.country_col, cfg.currency_col)


@job
def period_counts(spark, folder):
    """Rows and distinct firms per fiscal year of the clean panel."""
    run = StudyRun(spark, folder, narrow=True)
    return P.period_counts(run.panel, run.cfg.entity, run.cfg.period)


@job
def completeness(spark, folder):
    """Percent non-missing of twelve accounts variables of the clean panel, with a bar."""
    return P.completeness(StudyRun(spark, folder).panel, COMPLETENESS_COLUMNS)


@job
def panel_preview(spark, folder):
    """First ten rows of the sorted clean panel for eleven identifying and accounts columns."""
    run = StudyRun(spark, folder)
    cols = list(PREVIEW_COLUMNS)
    order = [run.cfg.entity, run.cfg.period] + [c for c in cols if c not in (run.cfg.entity, run.cfg.period)]
    return P.preview(run.panel, cols, order, 10)


# -------------------------------------------------------------------------- analysis sample

@job
def quality_filter(spark, folder):
    """Clean-panel rows with at > 0.1, sale > 0 and seq > 0."""
    return StudyRun(spark, folder).unstored.quality


@job
def min_size_filter(spark, folder):
    """Rows with at least one million of total assets."""
    return StudyRun(spark, folder).unstored.min_size


@job
def sme_filter(spark, folder):
    """Small and medium firm-years by the staff or the balance-sheet limit."""
    return StudyRun(spark, folder).unstored.sme


@job
def sme_filter_both_limits(spark, folder):
    """Small and medium firm-years meeting the staff and the balance-sheet limit together (the
    stricter reading of the SME definition), from the same size-filtered rows."""
    run = StudyRun(spark, folder)
    cfg = run.cfg
    return C.filter_sme(run.unstored.min_size, cfg.sme_staff_col, cfg.sme_max_staff,
                        cfg.sme_assets_col, cfg.sme_max_assets, combine="and")


@job
def sample_ratios(spark, folder):
    """SME rows with roa, leverage, ln_at, lev_x_size, capx_intensity and cash_ratio."""
    return StudyRun(spark, folder).unstored.ratios


@job
def joint_outliers(spark, folder):
    """Firm-years whose combination of ratios is unusual, though each ratio alone may not be. Nothing is
    clipped before. The limit is the 97.5% point of the chi-square distribution with five degrees of
    freedom, and distances are scaled to its median."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    rows = run.unstored.core.select(cfg.entity, cfg.period, *cfg.describe_vars)
    return mark_joint_outliers(rows, list(cfg.describe_vars), median=4.35146, limit=12.8325)


@job
def winsor_bounds(spark, folder):
    """Pooled 1st and 99th percentile bounds of the four winsorized ratios."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    q = exact_quantiles(run.steps.core, cfg.winsor_vars, [cfg.winsor_lower, cfg.winsor_upper])
    return _bounds_frame(q, cfg)


def _bounds_frame(q: DataFrame, cfg: StudyConfig) -> DataFrame:
    wide = q.groupBy("variable").pivot("prob", [float(cfg.winsor_lower), float(cfg.winsor_upper)]).agg(
        F.first("value"))
    return wide.toDF("variable", "lower", "upper")


@job
def approx_winsor_bounds(spark, folder):
    """The same bounds from Spark's quantile sketch, within 1/10000 of n in rank."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    q = approx_quantiles(run.steps.core, cfg.winsor_vars, [cfg.winsor_lower, cfg.winsor_upper])
    return _bounds_frame(q, cfg)


@job
def analysis_sample(spark, folder):
    """The analysis sample, written as a table and returned."""
    run = StudyRun(spark, folder)
    return run.write_sample(run_folder(spark, "sample"))


@job
def sample_overview(spark, folder):
    """Firm-years, firms, countries and years that the analysis sample covers."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    return run.steps.sample.agg(
        F.count("*").alias("rows"), F.countDistinct(cfg.entity).alias("firms"),
        F.countDistinct(cfg.country_col).alias("countries"),
        F.min(cfg.period).cast("int").alias("first_year"),
        F.max(cfg.period).cast("int").alias("last_year"))


@job
def consecutive_year_runs(spark, folder):
    """Each sample firm's years, gaps and longest run of consecutive years. The study's text asks
    for three years in a row, while its sample rule counts rows."""
    run = StudyRun(spark, folder, narrow=True)
    firm, year = run.cfg.entity, F.col(run.cfg.period).cast("int")
    years = run.steps.sample.select(firm, year.alias("year")).distinct()
    place = F.row_number().over(Window.partitionBy(firm).orderBy("year"))
    return (years.withColumn("run", F.col("year") - place)
            .groupBy(firm, "run").agg(F.count("*").alias("length"), F.min("year").alias("first"),
                                      F.max("year").alias("last"))
            .groupBy(firm).agg(
                F.sum("length").cast("int").alias("years"), F.min("first").alias("first_year"),
                F.max("last").alias("last_year"),
                (F.max("last") - F.min("first") + 1 - F.sum("length")).cast("int")
                .alias("missing_years"),
                F.max("length").cast("int").alias("longest_run"),
                (F.max("length") >= 3).alias("three_in_a_row")))


@job
def firm_obs_counts(spark, folder):
    """Rows per firm in the winsorized sample and whether the firm meets the three-row rule."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    return C.entity_counts(run.steps.winsorized, cfg.entity, cfg.period).withColumn(
        "kept", F.col("rows") >= cfg.min_obs)


@job
def sample_attrition(spark, folder):
    """Rows kept and removed by each step from the newest snapshot to the analysis sample.

    Three passes instead of one per step: one grouped count over the snapshot rows (its
    groups are the de-duplicated rows, so the snapshot, de-duplication, currency and key
    counts come from one shuffle with map-side combine), one pass over the stored clean panel
    counting the cumulative filter conditions, and counts of the stored core and final tables."""
    return _attrition(StudyRun(spark, folder, narrow=True))


def _attrition(run: StudyRun) -> DataFrame:
    cfg = run.cfg
    groups, _ = _row_copies(run)
    euro = F.coalesce(F.col(cfg.currency_col) == F.lit(cfg.currency), F.lit(False))
    keyed = euro & F.col(cfg.entity).isNotNull() & F.col(cfg.period).isNotNull()
    head = groups.agg(F.sum("_copies").alias("snapshot"), F.count(F.lit(1)).alias("dedup"),
                      F.count_if(euro).alias("currency"), F.count_if(keyed).alias("keyed")).first()
    quality = C.quality_condition(dict(cfg.quality_above))
    size = quality & C.min_size_condition(cfg.min_size_col, cfg.min_size)
    sme = size & C.sme_condition(cfg.sme_staff_col, cfg.sme_max_staff, cfg.sme_assets_col,
                                 cfg.sme_max_assets, cfg.sme_combine)
    mid = run.panel.agg(F.count_if(quality).alias("quality"), F.count_if(size).alias("size"),
                        F.count_if(sme).alias("sme")).first()
    counts = [("snapshot", head["snapshot"] or 0), ("exact_duplicates", head["dedup"]),
              ("currency", head["currency"] or 0), ("missing_keys", head["keyed"] or 0),
              ("quality", mid["quality"] or 0), ("min_size", mid["size"] or 0),
              ("sme", mid["sme"] or 0), ("core_variables", run.steps.core.count()),
              ("min_obs", run.sample.count())]
    return P.attrition_from_counts(run.spark, counts)


@job
def column_ranges(spark, folder):
    """Minimum and maximum of the winsorized ratios before the three-row firm rule."""
    run = StudyRun(spark, folder, narrow=True)
    return P.column_ranges(run.steps.winsorized, run.cfg.winsor_vars)


# ------------------------------------------------------------------------------ descriptives

@job
def median_roa_by_year(spark, folder):
    """Rows and exact median return on assets per fiscal year of the analysis sample."""
    run = StudyRun(spark, folder, narrow=True)
    return D.median_by_period(run.sample, run.cfg.period, run.cfg.outcome).select(
        run.cfg.period, "rows", F.col("median").alias("median_roa"))


@job
def approx_median_roa_by_year(spark, folder):
    """Exact rows and a sketch median of return on assets per fiscal year."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    counts = run.sample.groupBy(cfg.period).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    med = approx_quantiles(run.sample, [cfg.outcome], [0.5], by=[cfg.period]).select(
        cfg.period, F.col("value").alias("median_roa"))
    return counts.join(med, cfg.period, "left")


def _summary(run: StudyRun) -> DataFrame:
    order = run.describe_order()
    stats = D.summary_statistics(run.sample, order)
    labels = run.spark.createDataFrame(
        [(r.variable, r.label, int(r.position)) for r in run.variable_labels],
        "variable string, label string, position int")
    return stats.drop("position").join(labels, "variable", "left").select(
        "position", "variable", "label", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


@job
def summary_statistics(spark, folder):
    """Count, mean, std, min, quartiles and max of the five variables, written as CSV too."""
    run = StudyRun(spark, folder, narrow=True)
    summary = materialize(_summary(run), "summary")
    _write_summary_csv(run, summary)
    return summary


def _write_summary_csv(run: StudyRun, summary: DataFrame, rounded: bool = False) -> str:
    path = run_folder(run.spark, "summary_csv")
    table = _rounded_summary(summary) if rounded else summary.orderBy("position").select(
        "label", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
    write_table_csv(table, path, headers={"label": "", "p25": "25%", "p50": "50%", "p75": "75%"})
    return path


def _rounded_summary(summary: DataFrame) -> DataFrame:
    stats = ["mean", "std", "min", "p25", "p50", "p75", "max"]
    return summary.orderBy("position").select(
        "label", "count", *[round_half_even(F.col(c), 4).alias(c) for c in stats])


@job
def summary_table_rounded(spark, folder):
    """The summary table rounded to four decimals (halves to even), written as CSV."""
    run = StudyRun(spark, folder, narrow=True)
    summary = materialize(_summary(run), "summary")
    _write_summary_csv(run, summary, rounded=True)
    return _rounded_summary(summary)


@job
def correlation_matrix(spark, folder):
    """Pairwise Pearson correlations of the five variables, all 25 ordered pairs."""
    run = StudyRun(spark, folder, narrow=True)
    return D.correlation_matrix(run.sample, run.describe_order())


@job
def correlation_table_rounded(spark, folder):
    """The correlation matrix laid out with display labels and rounded to two decimals."""
    run = StudyRun(spark, folder, narrow=True)
    order = run.describe_order()
    corr = D.correlation_matrix(run.sample, order)
    labels = {r.variable: r.label for r in run.variable_labels}
    lab = spark.createDataFrame([(v, labels.get(v), i) for i, v in enumerate(order)],
                                "var_a string, label string, pos int")
    wide = corr.groupBy("var_a").pivot("var_b", order).agg(F.first(round_half_even(F.col("corr"), 2)))
    return wide.join(lab, "var_a").orderBy("pos").select("label", *order)


@job
def roa_histogram(spark, folder):
    """Return on assets in sixty equal-width bins, empty bins kept."""
    run = StudyRun(spark, folder, narrow=True)
    return D.histogram(run.sample, run.cfg.outcome, run.cfg.histogram_bins)


@job
def roa_mean_median(spark, folder):
    """Non-null count, mean and exact median of return on assets."""
    run = StudyRun(spark, folder, narrow=True)
    return D.mean_and_median(run.sample, run.cfg.outcome).select(
        "rows", F.col("mean").alias("mean_roa"), F.col("median").alias("median_roa"))


@job
def leverage_binned_means(spark, folder):
    """Mean leverage and return on assets in fifteen equal-width leverage bins."""
    run = StudyRun(spark, folder, narrow=True)
    return D.binned_means(run.sample, run.cfg.main, run.cfg.outcome, run.cfg.leverage_bins)


@job
def size_leverage_binned_medians(spark, folder):
    """Median size and return on assets per leverage half and size bin."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    return D.grouped_binned_medians(run.sample, cfg.main, cfg.moderator, cfg.outcome, cfg.size_bins)


@job
def leverage_bins(spark, folder):
    """Each sample row's equal-width leverage bin (0 to 14)."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    binned, _ = V.bin_equal_width(run.sample, cfg.main, cfg.leverage_bins, "bin")
    return binned.select(cfg.entity, cfg.period, cfg.main, "bin")


@job
def leverage_halves(spark, folder):
    """Each sample row's leverage half at the median, ties going low."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    return V.bin_quantile(run.sample, cfg.main, name="grp").select(cfg.entity, cfg.period, cfg.main, "grp")


@job
def labelled_variables(spark, folder):
    """The five variables of each sample row in display order (a written file heads them
    with their labels)."""
    run = StudyRun(spark, folder, narrow=True)
    return run.sample.select(run.cfg.entity, run.cfg.period, *run.describe_order())


@job
def high_leverage_share(spark, folder):
    """Regression-sample firm-years with leverage strictly above the median, and their share."""
    run = StudyRun(spark, folder, narrow=True)
    return D.share_above_median(run.ctx.sample, run.cfg.main)


@job
def descriptives_stage(spark, folder):
    """The descriptive stage: write the sample and its summary table, produce the chart
    tables and the attrition and range reports; returns the summary table."""
    run = StudyRun(spark, folder)
    out = run_folder(spark, "descriptives")
    run.write_sample(f"{out}/sample")
    summary = materialize(_summary(run), "summary")
    write_table_csv(summary.orderBy("position").select(
        "label", "count", "mean", "std", "min", "p25", "p50", "p75", "max"), f"{out}/summary_csv",
        headers={"label": "", "p25": "25%", "p50": "50%", "p75": "75%"})
    cfg = run.cfg
    figures = {
        "correlation_matrix": D.correlation_matrix(run.sample, run.describe_order()),
        "roa_histogram": D.histogram(run.sample, cfg.outcome, cfg.histogram_bins),
        "median_roa_by_year": D.median_by_period(run.sample, cfg.period, cfg.outcome),
        "leverage_binned_means": D.binned_means(run.sample, cfg.main, cfg.outcome, cfg.leverage_bins),
        "size_leverage_binned_medians": D.grouped_binned_medians(
            run.sample, cfg.main, cfg.moderator, cfg.outcome, cfg.size_bins),
        "attrition": _attrition(run),
        "column_ranges": P.column_ranges(run.steps.winsorized, cfg.winsor_vars),
    }
    for name, frame in figures.items():
        frame.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    return summary


# ------------------------------------------------------------------------------- regressions

@job
def regression_sample_overview(spark, folder):
    """Observations and firms of the complete-case regression sample."""
    run = StudyRun(spark, folder, narrow=True)
    return run.ctx.sample.agg(F.count(F.lit(1)).cast("long").alias("obs"),
                              F.countDistinct(run.cfg.entity).cast("long").alias("firms"))


@job
def pooled_ols_hc3(spark, folder):
    """Model 1: pooled least squares with HC3 robust errors."""
    return StudyRun(spark, folder, narrow=True).fit(1).to_frame(spark)


@job
def twfe_clustered(spark, folder):
    """Model 2: two-way fixed effects with firm-clustered errors."""
    return StudyRun(spark, folder, narrow=True).fit(2).to_frame(spark)


@job
def twfe_clustered_small_sample(spark, folder):
    """Model 2 with the other common cluster factor, N/(N-1) (n-1)/(n-k-T), in place of n/df;
    estimates are those of model 2, standard errors and p-values change."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    within = run.ctx.within([cfg.outcome, cfg.main, cfg.interaction, *cfg.controls])
    return R.twfe_clustered(run.ctx.sample, cfg.outcome, cfg.base_regressors, cfg.entity,
                            cfg.period, within=within, scale="stata").to_frame(spark)


@job
def moderation_model(spark, folder):
    """Model 3: model 2 plus the leverage-size interaction."""
    return StudyRun(spark, folder, narrow=True).fit(3).to_frame(spark)


def _re_frame(spark, fit: R.Fit, with_t: bool = True) -> DataFrame:
    rows = [r + (fit.extra["sigma2_e"], fit.extra["sigma2_u"]) for r in fit.rows()]
    df = spark.createDataFrame(rows, "term string, position int, estimate double, std_error double, "
                                     "t_stat double, p_value double, sigma2_e double, sigma2_u double")
    return df if with_t else df.drop("t_stat")


@job
def random_effects(spark, folder):
    """The firm random-effects model without intercept or year effects."""
    run = StudyRun(spark, folder, narrow=True)
    return _re_frame(spark, run.fit(4))


@job
def random_effects_errors(spark, folder):
    """Classical standard errors and t-based p-values of the random-effects model."""
    fit = StudyRun(spark, folder, narrow=True).fit(4)
    return spark.createDataFrame(
        [(*row, int(fit.df_resid)) for row in fit.rows()],
        "term string, position int, estimate double, std_error double, t_stat double, "
        "p_value double, df_resid bigint").select(
        "term", "position", "estimate", "std_error", "t_stat", "df_resid", "p_value")


@job
def random_effects_intercept(spark, folder):
    """The firm random-effects model with a constant term."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    fit = R.random_effects(run.ctx.sample, cfg.outcome, cfg.base_regressors, cfg.entity,
                           intercept=True)
    return _re_frame(spark, fit, with_t=False)


@job
def hausman_test(spark, folder):
    """Joint test of whether firm fixed-effects and random-effects slopes differ."""
    run = StudyRun(spark, folder, narrow=True)
    spec = run.specs[4]
    return I.hausman_test(spark, R.random_effects(run.ctx.sample, spec.outcome, spec.regressors,
                                                  run.cfg.entity))


@job
def country_leverage_effects(spark, folder):
    """The leverage effect of model 2 fitted to each headquarters country alone."""
    run = StudyRun(spark, folder, narrow=True)
    cfg, spec = run.cfg, run.specs[2]
    sample = materialize(S.regression_sample(run.steps.sample, cfg).select(
        cfg.country_col, cfg.entity, cfg.period, spec.outcome, *spec.regressors), "regression_sample")
    return R.twfe_by_group(sample, spec.outcome, spec.regressors, cfg.country_col, cfg.entity,
                           cfg.period).where(F.col("term") == cfg.main).select(
        cfg.country_col, "rows", F.col("entities").alias("firms"), "estimate", "std_error", "p_value")


@job
def size_threshold(spark, folder):
    """The firm size at which the leverage effect changes: of all splits of the sample by size that leave
    15% of the rows on either side, the one under which model 2 fits best, with the effect and its error
    on either side. Without such a split, all but ``ssr_unsplit`` are null."""
    run = StudyRun(spark, folder, narrow=True)
    cfg, spec, sample = run.cfg, run.specs[2], run.ctx.sample
    within = R.within_transform(sample, [spec.outcome, *spec.regressors], cfg.entity, cfg.period,
                                keep=(cfg.main, cfg.moderator))
    within.frame = materialize(within.frame, "within")
    fit = R.twfe_clustered(sample, spec.outcome, spec.regressors, cfg.entity, cfg.period, within=within)
    best = best_split(split_fits(within, fit, spec.outcome, cfg.main, cfg.moderator, cfg.entity, cfg.period), fit.nobs)
    found = (None,) * 8
    if best:
        value, rows = best
        small = F.col(cfg.moderator) <= F.lit(value)
        parts = {"small": F.when(small, F.col(cfg.main)).otherwise(0.0), "large": F.when(small, 0.0).otherwise(F.col(cfg.main))}
        split = R.twfe_clustered(sample.withColumns(parts), spec.outcome,
                                 [*parts, *[x for x in spec.regressors if x != cfg.main]], cfg.entity, cfg.period)
        effects = [float(x) for i in range(2) for x in (split.estimate[i], split.std_error[i])]
        found = (value, rows, fit.nobs - rows, *effects, split.extra["ssr"])
    return spark.createDataFrame([(*found, fit.extra["ssr"])],
                                 "threshold double, rows_small bigint, rows_large bigint, estimate_small double, "
                                 "error_small double, estimate_large double, error_large double, ssr double, "
                                 "ssr_unsplit double")


@job
def dynamic_leverage_effects(spark, folder):
    """Short-run and long-run effect of leverage, allowing for last year's return on assets and leverage.
    All results are null where the rows don't determine the model."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    regressors = [(cfg.outcome, 1), (cfg.main, 0), (cfg.main, 1), *[(c, 0) for c in cfg.controls]]
    try:
        fit, covariance = dynamic_panel(run.ctx.sample, cfg.outcome, regressors, cfg.entity, cfg.period)
        found = [(term, position, estimate, error, p) for term, position, estimate, error, _, p in fit.rows()]
        found.append(("long_run", len(found) + 1, *long_run_effect(fit, covariance, cfg.main, cfg.outcome)))
    except R.NotEstimable:
        terms = [f"lag_{name}" if lag else name for name, lag in regressors]
        found = [(term, i, None, None, None) for i, term in enumerate([*terms, "long_run"], 1)]
    return spark.createDataFrame(found, "term string, position int, estimate double, std_error double, p_value double")


@job
def imputed_leverage_effects(spark, folder):
    """Model 2 with missing debt, investment and cash drawn several times from the firm-year's other
    ratios, where the study counts them as zero.

    Ratios are clipped at the bounds of the values seen. ``due_to_missing`` is the share of an estimate's
    variance that comes from not knowing the missing values. Results are null where the rows don't
    determine the model."""
    run = StudyRun(spark, folder, narrow=True)
    cfg, spec = run.cfg, run.specs[2]
    missing = {ratio: F.when(F.col(item).isNotNull(), F.col(ratio)) for ratio, item in cfg.zero_filled.items()}
    core = run.steps.core.withColumns(missing).select(
        cfg.entity, cfg.period, cfg.outcome, cfg.moderator, *cfg.zero_filled)
    core = materialize(C.filter_min_obs(core, cfg.entity, cfg.period, cfg.min_obs), "core")
    bounds = V.winsor_bounds(core, cfg.winsor_vars, cfg.winsor_lower, cfg.winsor_upper)
    tables = impute(V.winsorize(core, cfg.winsor_vars, bounds=bounds), [*cfg.zero_filled], [cfg.outcome, cfg.moderator])
    fits = R.twfe_by_group(tables, spec.outcome, spec.regressors, "imputation", cfg.entity, cfg.period).collect()
    found = {(r["imputation"], r["term"]): (r["estimate"], r["std_error"]) for r in fits}
    runs = sorted({i for i, _ in found})
    values = np.array([[found[i, term] for term in spec.regressors] for i in runs], float).reshape(-1, len(spec.regressors), 2)
    estimable = len(runs) > 1 and not np.isnan(values).any()
    results = pooled(values[:, :, 0], values[:, :, 1]) if estimable else [(None,) * 4] * len(spec.regressors)
    return spark.createDataFrame(
        [(term, i, *result, len(runs)) for i, (term, result) in enumerate(zip(spec.regressors, results), 1)],
        "term string, position int, estimate double, std_error double, p_value double, due_to_missing double, "
        "imputations int")


@job
def roa_quantile_effects(spark, folder):
    """Model 1 for weak, typical and strong return on assets: its regression at five quantiles, each with
    the least possible loss."""
    run = StudyRun(spark, folder, narrow=True)
    spec = run.specs[1]
    fits = quantile_regression(run.ctx.sample, spec.outcome, spec.regressors, QUANTILES)
    return spark.createDataFrame(
        [(q, term, i, float(b), loss) for q, (found, loss) in zip(QUANTILES, fits)
         for i, (term, b) in enumerate(zip(["Intercept", *spec.regressors], found))],
        "quantile double, term string, position int, estimate double, loss double")


@job
def many_way_fixed_effects(spark, folder):
    """Model 2 with firm, country-year and industry-year effects, so that national and industry cycles
    can't drive the leverage effect. An industry is the first two digits of the industry code; rows
    without a country or a code are left out. Where the rows don't determine the model, the results
    are null. ``absorbed`` counts the effects."""
    run = StudyRun(spark, folder, narrow=True, also=("sic",))
    cfg, spec = run.cfg, run.specs[2]
    rows = S.regression_sample(run.steps.sample, cfg).where(F.col(cfg.country_col).isNotNull() & F.col("sic").isNotNull())
    sample = materialize(rows.select(
        cfg.entity, spec.outcome, *spec.regressors,
        F.struct(cfg.country_col, cfg.period).alias("country_year"),
        F.struct(F.substring("sic", 1, 2).alias("industry"), cfg.period).alias("industry_year")), "regression_sample")
    within = many_way_transform(sample, [spec.outcome, *spec.regressors], cfg.entity, ["country_year", "industry_year"])
    try:
        found = R.twfe_clustered(sample, spec.outcome, spec.regressors, cfg.entity, "", within=within).rows()
    except R.NotEstimable:
        found = [(term, i, None, None, None, None) for i, term in enumerate(spec.regressors, 1)]
    return spark.createDataFrame([(*row, within.absorbed) for row in found],
                                 "term string, position int, estimate double, std_error double, t_stat double, "
                                 "p_value double, absorbed bigint")


@job
def all_currency_study(spark, folder):
    """Two-way fixed effects of leverage on return on assets for small firms of every reporting
    currency; the sample is written with its ratios."""
    run = StudyRun(spark, folder, replace(DEFAULT, currency_col=""))
    cfg = run.cfg
    path = f"{run_folder(spark, 'all_currency')}/sample"
    write_panel(S.all_currency_sample(run.clean.panel, cfg), path)
    return R.twfe_clustered(read_panel(spark, path), cfg.outcome, [*cfg.zero_filled], cfg.entity,
                            cfg.period).to_frame(spark)


@job
def within_transform(spark, folder):
    """Outcome and regressors with firm and year effects removed, exactly."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    return run.ctx.within(cfg.regression_vars).frame.select(cfg.entity, cfg.period, *cfg.regression_vars)


@job
def twfe_alternating_projections(spark, folder):
    """Model 2 slopes by alternating firm and year demeaning to convergence."""
    run = StudyRun(spark, folder, narrow=True)
    cfg = run.cfg
    cols = [cfg.outcome, *cfg.base_regressors]
    frame, iterations = R.alternating_projections(run.ctx.sample, cols, cfg.entity, cfg.period)
    beta = R.slopes_from_within(frame, cfg.outcome, cfg.base_regressors)
    return spark.createDataFrame([(t, float(b), int(iterations)) for t, b in zip(cfg.base_regressors, beta)],
                                 "term string, estimate double, iterations int")


@job
def coefficient_table(spark, folder):
    """Estimates, errors, p-values and stars of models 1 to 3 in one long table."""
    run = StudyRun(spark, folder, narrow=True)
    return I.coefficient_frame(spark, run.table_fits, run.labels).select(
        "model", "term", "estimate", "std_error", "p_value", "stars")


@job
def fit_statistics(spark, folder):
    """Observations, residual degrees of freedom and R-squared of models 1 to 3."""
    run = StudyRun(spark, folder, narrow=True)
    return I.fit_statistics(spark, run.table_fits, run.labels).select("model", "nobs", "df_resid", "r2")


def _regression_table(run: StudyRun) -> DataFrame:
    cfg = run.cfg
    ids = S.table_models(run.specs)
    coefs = I.coefficient_frame(run.spark, run.table_fits, run.labels)
    stats = I.fit_statistics(run.spark, run.table_fits, run.labels)
    terms = [cfg.main, cfg.interaction, *cfg.controls]
    return I.regression_table(coefs, stats, terms, ids, S.table_effects(run.specs, ids))


@job
def regression_table(spark, folder):
    """Models 1 to 3 side by side as the study publishes them."""
    return _regression_table(StudyRun(spark, folder, narrow=True))


def _table_headers(run: StudyRun) -> dict:
    heads = {"variable": "Variable"}
    for m in S.table_models(run.specs):
        heads[f"model_{m}"] = run.labels[m]
        heads[f"model_{m}_se"] = f"{run.labels[m]}_se"
    return heads


def _write_regression_csv(run: StudyRun, table: DataFrame, path: str) -> str:
    ids = S.table_models(run.specs)
    cols = ["variable"] + [c for m in ids for c in (f"model_{m}", f"model_{m}_se")] + ["row_order"]
    return write_table_csv(table.select(*cols), path, headers=_table_headers(run), order_by="row_order")


@job
def regression_csv_roundtrip(spark, folder):
    """Write the regression table as one CSV file with display headers and read it back,
    every empty cell reading as ''."""
    run = StudyRun(spark, folder, narrow=True)
    path = run_folder(spark, "regression_csv")
    _write_regression_csv(run, _regression_table(run), path)
    ids = S.table_models(run.specs)
    schema = ", ".join(["variable string"] + [f"{c} string" for m in ids
                                              for c in (f"model_{m}", f"model_{m}_se")] + ["row_order int"])
    return read_table_csv(spark, path, schema)


@job
def fe_re_gap(spark, folder):
    """Leverage coefficient of two-way fixed effects versus random effects."""
    run = StudyRun(spark, folder, narrow=True)
    return I.fe_re_gap(spark, run.fit(2), run.fit(4), run.cfg.main, run.cfg.fe_re_threshold)


@job
def ols_fe_gap(spark, folder):
    """Leverage coefficient of pooled OLS versus two-way fixed effects, in percent."""
    run = StudyRun(spark, folder, narrow=True)
    return I.ols_fe_gap(spark, run.fit(1), run.fit(2), run.cfg.main, run.cfg.ols_fe_threshold)


@job
def hypothesis_verdicts(spark, folder):
    """Verdict of each hypothesis from its model's coefficient sign and p-value."""
    run = StudyRun(spark, folder, narrow=True)
    hyps = run.t["hypotheses"]
    needed = sorted({int(r.model_id) for r in hyps.select("model_id").distinct().collect()})
    fits = S.fit_models(run.ctx, run.specs, needed)
    coefs = I.coefficient_frame(spark, fits, run.labels)
    return I.hypothesis_verdicts(hyps, coefs)


@job
def current_estimates(spark, folder, state: str | None = None):
    """Model 2 kept current while pull records stream in: each firm-year counts with its newest records.
    Every batch publishes its estimates; returned are those once all records have been read.

    With a shared folder ``state``, a later call goes on where the last one stopped."""
    run = StudyRun(spark, folder)
    state = state or run_folder(spark, "current_estimates")
    written = run.t["pull_log"].where("status = 'ok'")
    EST.start_estimates(_record_stream(run), state, written, run.specs[2], run.cfg).awaitTermination()
    return EST.latest_estimates(spark, state)


@job
def wild_cluster_bootstrap(spark, folder):
    """Each hypothesis about a model with firm and year effects, retested by resampling the signs of whole
    firms' residuals."""
    run = StudyRun(spark, folder, narrow=True)
    cfg, found = run.cfg, []
    for hypothesis in run.t["hypotheses"].collect():
        spec = run.specs.get(hypothesis.model_id)
        if spec and spec.entity_effects == "fixed" and spec.time_effects and hypothesis.term in spec.regressors:
            fit = run.fit(spec.model_id)
            within = run.ctx.within([cfg.outcome, cfg.main, cfg.interaction, *cfg.controls])
            p = wild_cluster_p_value(within, fit, spec.outcome, hypothesis.term, cfg.entity, cfg.period)
            at = fit.terms.index(hypothesis.term)
            found.append((hypothesis.hyp_id, hypothesis.model_id, hypothesis.term, float(fit.estimate[at]),
                          float(fit.t_stat[at]), p, REPLICATES))
    tested = spark.createDataFrame(found, "hyp_id string, model_id bigint, term string, estimate double, "
                                   "t_stat double, p_value double, replicates int")
    verdicts = I.hypothesis_verdicts(run.t["hypotheses"].join(tested.select("hyp_id"), "hyp_id", "left_semi"), tested)
    return tested.join(verdicts.select("hyp_id", "verdict"), "hyp_id")


@job
def leverage_study(spark, folder):
    """The regression stage on the analysis sample: all models on one shared sample, the
    comparisons and verdicts (written beside the table), and the regression table as CSV."""
    run = StudyRun(spark, folder, narrow=True)
    return _run_leverage_study(run, run_folder(spark, "leverage_study"))


def _run_leverage_study(run: StudyRun, out: str) -> DataFrame:
    res = S.leverage_study(run.spark, run.sample, run.t["model_specs"], run.t["hypotheses"], run.cfg)
    table = materialize(res.table, "regression_table")
    reports = {"fe_re_gap": res.fe_re, "ols_fe_gap": res.ols_fe,
               "hypothesis_verdicts": res.verdicts, "coefficients": res.coefficients,
               "fit_statistics": res.statistics}
    writes = [lambda: _write_regression_csv(run, table, f"{out}/regression_csv")]
    writes += [lambda n=name, f=frame: f.coalesce(1).write.mode("overwrite").parquet(f"{out}/{n}")
               for name, frame in reports.items() if frame is not None]
    concurrently(writes)
    return table


@job
def full_study(spark, folder):
    """End to end: snapshots from the pulls, the newest snapshot loaded from its files, the
    clean panel and its manifest, the analysis sample and its summary table, and the regression
    table, each written; returns the regression table."""
    cfg = DEFAULT
    out = run_folder(spark, "full_study")
    loaded = _load_newest(StudyRun(spark, folder, cfg), f"{out}/snapshots")
    run = StudyRun(spark, folder, cfg, loaded=loaded)
    _write_clean(run, f"{out}/clean")
    run.write_sample(f"{out}/sample")
    summary = _summary(run)
    write_table_csv(summary.orderBy("position").select(
        "label", "count", "mean", "std", "min", "p25", "p50", "p75", "max"), f"{out}/summary_csv",
        headers={"label": "", "p25": "25%", "p50": "50%", "p75": "75%"})
    return _run_leverage_study(run, f"{out}/regression")
