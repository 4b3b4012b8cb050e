"""Extraction from the accounts source: standard records, pulls and their per-year layout.

The source table holds one row per record that a pull returned, tagged with the pull's name
(``YYYY-MM-DD_HH-MM-SS``, so name order is time order). Extraction keeps the standard records
of a fiscal-year window and lays them out one partition per fiscal year, which is the shape a
per-year query against a remote database (``spark.read.jdbc`` with one predicate per year)
produces as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..config import DEFAULT, StudyConfig


def standard_record_condition(cfg: StudyConfig = DEFAULT) -> Column:
    """Fiscal year inside the window and every record flag equal to its standard value.
    Comparisons are exact and case-sensitive; NULL fails, so rows with a missing year or flag
    drop out. Parquet receives these as pushed filters."""
    conds = [F.col(cfg.period).between(cfg.start_period, cfg.end_period)]
    conds += [F.col(name) == F.lit(value) for name, value in cfg.flags.items()]
    return reduce(lambda a, b: a & b, conds)


def standard_records(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """All standard records of every pull; columns and values pass through unchanged."""
    return df.where(standard_record_condition(cfg))


def filters_text(cfg: StudyConfig = DEFAULT) -> str:
    """The record-flag filter as a manifest states it."""
    return ", ".join(f"{k}={v}" for k, v in cfg.flags.items())


def newest_pull_id(df: DataFrame, cfg: StudyConfig = DEFAULT) -> str:
    """Greatest pull name present (one scalar aggregate over a single column)."""
    newest = df.agg(F.max(cfg.snapshot_col)).first()[0]
    if newest is None:
        raise ValueError("the source holds no pull")
    return newest


def ok_periods(pull_log: DataFrame, pull_id: str, cfg: StudyConfig = DEFAULT) -> list[int]:
    """Fiscal years whose yearly file the pull log records as written (status ``ok``).
    The log has one row per requested year, so this list is bounded by the year window."""
    rows = (pull_log.where((F.col(cfg.snapshot_col) == pull_id) & (F.col("status") == "ok"))
            .select(F.col(cfg.period).cast("int").alias("p")).distinct().collect())
    return sorted(r.p for r in rows)


def parse_dates(df: DataFrame, cols=("datadate",)) -> DataFrame:
    """Text date columns become dates; date columns stay as they are."""
    types = dict(df.dtypes)
    fixes = {c: F.to_date(F.col(c)) for c in cols if c in types and types[c] == "string"}
    return df.withColumns(fixes) if fixes else df


_KEYS: dict[int, list[int]] = {}


def _partition_keys(spark: SparkSession, n: int) -> list[int]:
    """For each partition index i < n, a small integer whose Spark hash lands in partition i.

    ``repartition(n, key)`` places a row in ``pmod(hash(key), n)``; keying each fiscal year by
    the integer found here gives exactly one partition per year with no collisions. The search
    is a tiny job over ``50 * n`` integers; Spark's hash is fixed, so each ``n`` is searched
    once per process."""
    if n in _KEYS:
        return _KEYS[n]
    found = (spark.range(0, 50 * n)
             .select(F.col("id"), F.pmod(F.hash(F.col("id")), F.lit(n)).alias("part"))
             .groupBy("part").agg(F.min("id").alias("id")).collect())
    keys = {r.part: r.id for r in found}
    if len(keys) < n:
        raise RuntimeError("could not find a partition key for every partition")
    _KEYS[n] = [keys[i] for i in range(n)]
    return _KEYS[n]


def partition_by_period(df: DataFrame, period: str, periods: list[int],
                        files_per_period: int = 1) -> DataFrame:
    """Repartition so that each period's rows form exactly ``files_per_period`` partitions of
    their own (one by default). One scan and one shuffle; rows of a period are spread over its
    slots by a hash of the whole row, so a large year can be split into several files."""
    spark = df.sparkSession
    n = len(periods) * files_per_period
    keys = _partition_keys(spark, n)
    index = F.create_map(*[x for i, p in enumerate(periods) for x in (F.lit(p), F.lit(i))])
    slot = index[F.col(period).cast("int")] * files_per_period
    if files_per_period > 1:
        slot = slot + F.pmod(F.xxhash64(*df.columns), F.lit(files_per_period))
    key = F.array(*[F.lit(k).cast("long") for k in keys])[slot]
    return df.repartition(n, key)


def extract_standard_records(source: DataFrame, pull_id: str | None = None,
                             cfg: StudyConfig = DEFAULT, files_per_year: int = 1) -> DataFrame:
    """Standard records of one pull (the newest by default), one partition per fiscal year
    (``files_per_year`` partitions per year for very large years). Years without rows get no
    partition. Nothing is de-duplicated, coerced or sorted."""
    pull_id = pull_id or newest_pull_id(source, cfg)
    recs = parse_dates(standard_records(source.where(F.col(cfg.snapshot_col) == pull_id), cfg))
    years = [int(r.p) for r in recs.select(F.col(cfg.period).cast("int").alias("p"))
             .distinct().collect()]
    if not years:
        raise ValueError(f"pull {pull_id} has no standard records")
    return partition_by_period(recs, cfg.period, sorted(years), files_per_year)


def newest_pull_records(source: DataFrame, pull_log: DataFrame,
                        cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The newest pull's standard records restricted to the years its log records as written.

    This is the row set of loading the newest snapshot, expressed as one pruned scan: the pull
    name and the year list become literal filters that reach the Parquet reader. Raises if there
    is no such row; an older pull never takes its place."""
    newest = source.agg(F.max(cfg.snapshot_col).alias("_newest"))
    found = (pull_log.join(newest, F.col(cfg.snapshot_col) == F.col("_newest"))
             .where(F.col("status") == "ok")
             .select("_newest", F.col(cfg.period).cast("int").alias("p")).distinct().collect())
    if not found:
        raise ValueError(f"the newest pull {newest_pull_id(source, cfg)} wrote no yearly file")
    pull_id = found[0]["_newest"]
    years = sorted(r.p for r in found)
    out = standard_records(source.where(F.col(cfg.snapshot_col) == pull_id), cfg)
    out = out.where(F.col(cfg.period).isin([float(y) for y in years]))
    if out.isEmpty():
        raise ValueError(f"the newest pull {pull_id} has no standard records in its written years")
    return out


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name. A column absent from a frame is NULL on its rows; a column
    that is text in one frame and a number in another becomes text everywhere (numbers are
    cast to their text form first), so no value is lost to a failed cast."""
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, set] = {}
    for f in frames:
        for name, dtype in f.dtypes:
            types.setdefault(name, set()).add(dtype)
    to_text = {n for n, ts in types.items() if "string" in ts and len(ts) > 1}
    fixed = []
    for f in frames:
        casts = {c: F.col(c).cast(StringType()) for c in f.columns if c in to_text}
        fixed.append(f.withColumns(casts) if casts else f)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), fixed)
