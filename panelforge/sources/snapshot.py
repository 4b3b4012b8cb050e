"""Snapshots: one folder per pull holding one Parquet file per fiscal year.

Layout of a snapshot root::

    <root>/<pull_id>/year=<fiscal year>/part-....parquet   one file per year (by default)
    <root>/<pull_id>/_source_columns/                        the source's column list (CSV)
    <root>/<pull_id>/_manifest/                              one-row run manifest (Parquet)

Every yearly file carries all source columns unchanged (``fyear`` stays as the source typed it;
``year`` is only the folder key). Folders starting with ``_`` are invisible to Parquet reads.
A snapshot folder is never overwritten: a new pull writes a new folder and earlier snapshots
stay as they are. Loading reads the newest folder by name, skips unreadable files, and unions the
years by column name.
"""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, StudyConfig
from ..functions.expressions import normalized_name
from ..session import concurrently
from .pulls import (filters_text, ok_periods, parse_dates, partition_by_period, standard_records,
                    union_by_name)

YEAR_KEY = "year"

# How Spark reports a file that is no Parquet file, and files whose columns differ in type.
CORRUPT = "CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA|is not a Parquet file"
CONFLICT = "CANNOT_MERGE_SCHEMA|CANNOT_MERGE_INCOMPATIBLE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (no recursion), through the Hadoop file system so
    that local, HDFS and object-store paths behave alike."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def source_columns_sidecar(source_columns: DataFrame, pull_id: str | None = None) -> DataFrame:
    """A pull's saved column list with normalised names (trimmed, lower-cased, spaces to
    underscores); pulls without a saved list have no rows."""
    df = source_columns if pull_id is None else source_columns.where(F.col("pull_id") == pull_id)
    return df.select("pull_id", F.col("position").cast("int"),
                     normalized_name(F.col("column_name")).alias("name"),
                     "data_type", F.col("nullable").cast("boolean"))


def snapshot_manifest(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pull: fiscal years with rows (ascending), first and last year, rows and distinct
    firms of its standard records, and the filters applied. The year list is bounded by the
    year window."""
    year = F.col(cfg.period).cast("int")
    return (records.groupBy(cfg.snapshot_col).agg(
        F.sort_array(F.collect_set(year)).alias("years_loaded"),
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.countDistinct(cfg.entity).cast("long").alias("firms"))
        .withColumn("filters", F.lit(filters_text(cfg))))


def write_snapshot(records: DataFrame, root: str, pull_id: str,
                   source_columns: DataFrame | None = None, cfg: StudyConfig = DEFAULT,
                   files_per_year: int | None = 1, years: list[int] | None = None,
                   manifest: DataFrame | None = None) -> str:
    """Write one pull's standard records as ``<root>/<pull_id>/`` with one Parquet file per
    fiscal year (``files_per_year`` splits a very large year over several files and tasks; with
    None, Spark splits years by their size),
    the pull's source column list beside it when there is one, and its run manifest.
    Fails rather than touch an existing snapshot. ``years`` and ``manifest`` may be given when
    already known (``write_snapshots`` computes them for all pulls at once)."""
    folder = f"{root.rstrip('/')}/{pull_id}"
    recs = parse_dates(records).withColumn(YEAR_KEY, F.col(cfg.period).cast("int"))
    if years is None:
        years = sorted(r[0] for r in recs.select(YEAR_KEY).distinct().collect())
    if not years:
        raise ValueError(f"pull {pull_id} has no standard records to write")
    laid_out = (partition_by_period(recs, YEAR_KEY, years, files_per_year) if files_per_year
                else recs.hint("rebalance", YEAR_KEY))
    laid_out.write.mode("errorifexists").partitionBy(YEAR_KEY).parquet(folder)
    if source_columns is not None:
        sidecar = source_columns_sidecar(source_columns, pull_id)
        if not sidecar.isEmpty():
            (sidecar.orderBy("position").coalesce(1).write.mode("errorifexists")
             .option("header", True).csv(f"{folder}/_source_columns"))
    if manifest is None:
        manifest = snapshot_manifest(records, cfg)
    manifest = manifest.withColumn("written_at", F.current_timestamp())
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return folder


def write_snapshots(source: DataFrame, root: str, source_columns: DataFrame | None = None,
                    cfg: StudyConfig = DEFAULT, files_per_year: int | None = 1,
                    parallel: int = 4) -> list[str]:
    """Write a snapshot folder for every pull of the source (standard records only).

    The pulls' years and manifests come from one aggregate over all pulls (a few rows per pull),
    and up to ``parallel`` pulls are written at once as concurrent Spark jobs."""
    recs = standard_records(source, cfg)
    manifests = snapshot_manifest(recs, cfg).collect()
    if not manifests:
        return []
    schema = snapshot_manifest(recs, cfg).schema
    spark = source.sparkSession
    with_list = set()
    if source_columns is not None:
        with_list = {r[0] for r in source_columns.select("pull_id").distinct().collect()}

    def one(row) -> str:
        pull = row[cfg.snapshot_col]
        return write_snapshot(
            recs.where(F.col(cfg.snapshot_col) == pull), root, pull,
            source_columns if pull in with_list else None, cfg, files_per_year,
            years=list(row["years_loaded"]), manifest=spark.createDataFrame([row], schema))

    rows = sorted(manifests, key=lambda r: r[cfg.snapshot_col])
    return concurrently([partial(one, row) for row in rows], parallel)


def written_file_counts(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows and distinct firms per written yearly file of a snapshot folder, read back from the
    files themselves (``_metadata.file_path`` names the file a row came from)."""
    df = spark.read.parquet(folder)
    return (df.groupBy(F.col(YEAR_KEY).alias(cfg.period), F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.countDistinct(cfg.entity).cast("long").alias("firms")))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of one folder, in order."""
    p, fs = _fs(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.isFile() and not s.getPath().getName().startswith(("_", ".")))


def _read_if(spark: SparkSession, paths: list[str], unless: str) -> DataFrame | None:
    """The files as one table, or ``None`` on an error that matches ``unless``; others are raised."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except Exception as error:
        if re.search(unless, str(error)):
            return None
        raise


def readable_files(spark: SparkSession, folder: str, years: list[int] | None = None,
                   skipped: list[str] | None = None) -> dict[int, dict[str, int]]:
    """Each yearly folder's readable files with their number of rows; paths of corrupt files are added
    to ``skipped``.

    One distributed job reads the footers of all files. Only files that gave no rows there, which are
    corrupt or empty, are opened again one by one; any error but a corrupt file, such as a denied or
    failing storage, is raised."""
    keys = {int(name.removeprefix(f"{YEAR_KEY}=")): f"{folder}/{name}"
            for name in list_folders(spark, folder) if name.startswith(f"{YEAR_KEY}=")}
    keys = {year: path for year, path in keys.items() if years is None or year in years}
    if not keys:
        raise FileNotFoundError(f"no yearly folder in {folder}")
    counts = (spark.read.schema(f"{YEAR_KEY} int").option("basePath", folder)
              .option("ignoreCorruptFiles", "true").parquet(*keys.values())
              .groupBy(F.col("_metadata.file_path").alias("path")).count().collect())
    rows = {tuple(unquote(r["path"]).split("/")[-2:]): r["count"] for r in counts}
    found = {}
    for year, path in keys.items():
        found[year] = {}
        for file in list_files(spark, path):
            count = rows.get(tuple(file.split("/")[-2:]))
            if count is None:
                alone = _read_if(spark, [file], CORRUPT)
                if alone is None:
                    if skipped is not None:
                        skipped.append(file)
                    continue
                count = alone.count()
            found[year][file] = count
    return found


def _by_types(spark: SparkSession, parts: list[list[str]]) -> dict[frozenset, list[str]]:
    """Files by the types of their columns. ``parts`` are lists of files that mostly agree; halves of
    them are read apart until the types of each agree."""
    files = [file for part in parts for file in part]
    together = _read_if(spark, files, CONFLICT)
    if together is not None:
        return {frozenset(together.dtypes): files}
    parts = parts if len(parts) > 1 else [[file] for file in files]
    found = _by_types(spark, parts[:len(parts) // 2])
    for types, more in _by_types(spark, parts[len(parts) // 2:]).items():
        found[types] = found.get(types, []) + more
    return found


def read_snapshot(spark: SparkSession, folder: str, years: list[int] | None = None,
                  skipped: list[str] | None = None) -> DataFrame:
    """All readable yearly files of one snapshot folder, unioned by column name (a column
    missing from a year is NULL there; text-versus-number conflicts become text). Paths of corrupt
    files, which are left out, are added to ``skipped``.

    One scan reads all files whose column types agree, however many there are."""
    keys = [f for f in list_folders(spark, folder) if f.startswith(f"{YEAR_KEY}=") and (
        years is None or int(f.removeprefix(f"{YEAR_KEY}=")) in years)]
    if not keys:
        raise FileNotFoundError(f"no yearly folder in {folder}")
    together = _read_if(spark, [f"{folder}/{k}" for k in keys], f"{CORRUPT}|{CONFLICT}")
    if together is not None:
        return together
    by_year = [[*files] for files in readable_files(spark, folder, years, skipped).values() if files]
    if not by_year:
        raise FileNotFoundError(f"no readable yearly file in {folder}")
    return union_by_name([spark.read.option("mergeSchema", "true").parquet(*group)
                          for group in _by_types(spark, by_year).values()])


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly folder of a snapshot: ``fyear``, ``file_name``, ``status`` (``read``, or
    ``skipped`` if none of its files is readable) and the ``rows`` read."""
    found = readable_files(spark, folder)
    if not any(found.values()):
        raise FileNotFoundError(f"no readable yearly file in {folder}")
    return spark.createDataFrame(
        [(year, f"fyear_{year}.parquet", "read" if files else "skipped", sum(files.values()))
         for year, files in found.items()],
        "fyear int, file_name string, status string, rows bigint")


def newest_snapshot(spark: SparkSession, root: str) -> str:
    """Name of the newest snapshot folder (names sort in time order)."""
    names = [n for n in list_folders(spark, root) if not n.startswith(("_", "."))]
    if not names:
        raise FileNotFoundError(f"no snapshot folder in {root}")
    return names[-1]


def read_latest_snapshot(spark: SparkSession, root: str, pull_log: DataFrame | None = None,
                         cfg: StudyConfig = DEFAULT, pull_id: str | None = None,
                         skipped: list[str] | None = None) -> DataFrame:
    """Load the newest snapshot only, never falling back to an older one: the folder of
    ``pull_id``, the newest pull, or else the newest folder. With a pull log, only the years it
    records as written (status ``ok``) for that pull are read."""
    name = pull_id or newest_snapshot(spark, root)
    years = None if pull_log is None else ok_periods(pull_log, name, cfg)
    return read_snapshot(spark, f"{root.rstrip('/')}/{name}", years, skipped)


def read_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot folder's yearly files, unioned by column name; each row keeps its pull."""
    names = [n for n in list_folders(spark, root) if not n.startswith(("_", "."))]
    return union_by_name([read_snapshot(spark, f"{root.rstrip('/')}/{n}") for n in names])
