"""Cleaning and sample-selection operators over an (entity, period) panel.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``. Named columns must exist; all other columns pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.expressions import nan_to_null, normalize_name, parse_numeric_text


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")


def normalize_columns(df: DataFrame, underscores: bool = True) -> DataFrame:
    """Trim and lower-case every column name (and turn spaces into underscores). Two names
    that normalise to the same value are refused instead of silently merged."""
    names = [normalize_name(c, underscores) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating-point column: missing is one thing, not two."""
    fixes = {f.name: nan_to_null(F.col(f.name)) for f in df.schema.fields
             if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.withColumns(fixes) if fixes else df


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULL equal to NULL and NaN equal to NaN,
    text compared exactly. A hash aggregate with map-side combine: copies of a row collapse
    before the shuffle, so a heavily repeated row never lands whole on one task."""
    return df.dropDuplicates()


def count_key_duplicates(df: DataFrame, keys=("gvkey", "fyear")) -> DataFrame:
    """Surplus rows over distinct keys (NULL equal to NULL) and keys held by two or more rows.
    One grouped count with partial aggregation, then a one-row sum; removes nothing."""
    _require(df, *keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count_if(F.col("n") >= 2).cast("long").alias("affected_keys"),
    )


def filter_currency(df: DataFrame, col: str = "curcd", code: str = "EUR") -> DataFrame:
    """Rows whose currency equals ``code`` exactly (case and spaces matter, NULL fails)."""
    _require(df, col)
    return df.where(F.col(col) == F.lit(code))


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Rows with no NULL among ``cols``."""
    cols = list(cols)
    _require(df, *cols)
    return df.na.drop(how="any", subset=cols)


def coerce_numeric(df: DataFrame, protected) -> DataFrame:
    """Every text column outside ``protected`` becomes a double by the forgiving numeric parse
    (text that is not a number becomes NULL). Protected identifier columns stay text."""
    protected = set(protected)
    fixes = {name: parse_numeric_text(F.col(name)) for name, dtype in df.dtypes
             if dtype == "string" and name not in protected}
    return df.withColumns(fixes) if fixes else df


def cast_period(df: DataFrame, period: str = "fyear") -> DataFrame:
    """The period column as an integer, truncating through double so that text such as
    ``2015.0`` converts. A NULL period is an error: drop incomplete keys first."""
    _require(df, period)
    as_int = F.col(period).cast("double").cast("int")
    return df.withColumn(period, F.when(as_int.isNotNull(), as_int).otherwise(
        F.raise_error(F.lit(f"{period} is missing or not a number")).cast("int")))


def sort_panel(df: DataFrame, entity: str = "gvkey", period: str = "fyear") -> DataFrame:
    """Rows ordered by entity (text order) then period, NULLs last. A hash of the whole row
    breaks ties, so the range partitioner can split one very large firm-year over several
    tasks instead of sending all of it to one."""
    keys = [c for c in (entity, period) if c in df.columns]
    tie = F.xxhash64(*df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in keys], tie)


def sorted_for_write(df: DataFrame, entity: str = "gvkey", period: str = "fyear") -> DataFrame:
    """Globally sorted by (entity, period) for a file write; files follow that order and a
    busy firm-year is spread over several files (see ``sort_panel``)."""
    return sort_panel(df, entity, period)


def quality_condition(above: dict) -> Column:
    """Every ``col > bound``, strictly; NULL (and NaN) fails."""
    conds = [F.coalesce(nan_to_null(F.col(c)) > F.lit(v), F.lit(False)) for c, v in above.items()]
    return reduce(lambda a, b: a & b, conds)


def filter_quality(df: DataFrame, above: dict) -> DataFrame:
    """Keep rows with every ``col > bound``, strictly; NULL (and NaN, made NULL on entry) fails."""
    _require(df, *above)
    return df.where(quality_condition(above))


def min_size_condition(col: str = "at", floor: float = 1.0) -> Column:
    """``col >= floor`` (inclusive); NULL fails."""
    return F.coalesce(nan_to_null(F.col(col)) >= F.lit(floor), F.lit(False))


def filter_min_size(df: DataFrame, col: str = "at", floor: float = 1.0) -> DataFrame:
    """Keep rows with ``col >= floor`` (inclusive)."""
    _require(df, col)
    return df.where(min_size_condition(col, floor))


def sme_condition(staff_col: str = "emp", max_staff: float = 0.25, assets_col: str = "at",
                  max_assets: float = 43.0, combine: str = "or") -> Column:
    """``staff < max_staff`` OR (by default) ``assets <= max_assets``, per row; a missing value
    fails its own test only."""
    staff = F.coalesce(nan_to_null(F.col(staff_col)) < F.lit(max_staff), F.lit(False))
    assets = F.coalesce(nan_to_null(F.col(assets_col)) <= F.lit(max_assets), F.lit(False))
    if combine == "or":
        return staff | assets
    if combine == "and":
        return staff & assets
    raise ValueError("combine must be 'or' or 'and'")


def filter_sme(df: DataFrame, staff_col: str = "emp", max_staff: float = 0.25,
               assets_col: str = "at", max_assets: float = 43.0,
               combine: str = "or") -> DataFrame:
    """Small and medium firm-years, tested per row: ``staff < max_staff`` OR (by default)
    ``assets <= max_assets``. With OR, a missing staff count passes when assets do."""
    _require(df, staff_col, assets_col)
    return df.where(sme_condition(staff_col, max_staff, assets_col, max_assets, combine))


def entity_counts(df: DataFrame, entity: str = "gvkey", period: str = "fyear") -> DataFrame:
    """Rows per non-null entity (counting non-null periods; repeated periods count)."""
    _require(df, entity, period)
    return (df.where(F.col(entity).isNotNull()).groupBy(entity)
            .agg(F.count(period).cast("long").alias("rows")))


def filter_min_obs(df: DataFrame, entity: str = "gvkey", period: str = "fyear",
                   n: int = 3) -> DataFrame:
    """Keep rows of entities with at least ``n`` rows (repeats counted, gaps allowed).

    The per-entity count is a partial aggregate, so a firm holding a third of all rows costs
    one partial count per task; the semi-join back is broadcast when the key list is small and
    otherwise a sort-merge join whose skewed side adaptive execution splits."""
    keep = entity_counts(df, entity, period).where(F.col("rows") >= n).select(entity)
    return df.join(keep, on=entity, how="left_semi")
