"""Extraction from a remote accounts database with Spark's JDBC source.

The source is queried once per fiscal year, each year becoming one partition of one Spark job
(``spark.read.jdbc`` with one predicate per year), so years are fetched in parallel by the
executors instead of one after another. The record filters travel inside every predicate and
run in the database. A year whose query fails fails the job: a snapshot never silently lacks
a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, StudyConfig
from .pulls import parse_dates


def _quoted(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


def period_predicates(period: str, periods, where: str | None = None) -> list[str]:
    """One SQL predicate per period, each with the shared filter ``where`` appended."""
    extra = f" AND ({where})" if where else ""
    return [f"{period} = {_quoted(p)}{extra}" for p in periods]


def standard_where(cfg: StudyConfig = DEFAULT) -> str:
    """The record-flag filter as SQL text for the database."""
    return " AND ".join(f"{name} = {_quoted(value)}" for name, value in cfg.flags.items())


def read_sql_by_period(spark: SparkSession, url: str, table: str, period: str = "fyear",
                       periods=None, where: str | None = None, date_cols=("datadate",),
                       properties: dict | None = None,
                       cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows of ``table`` for each period (the study's year window by default), one partition
    per period, with the standard-record filter unless ``where`` is given. Column names are
    trimmed and lower-cased; text date columns become dates."""
    if periods is None:
        periods = range(cfg.start_period, cfg.end_period + 1)
    preds = period_predicates(period, list(periods), standard_where(cfg) if where is None else where)
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties or {})
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    return parse_dates(df, date_cols)
