"""Panel profiles: overview, per-period counts, completeness, previews, top values and the
attrition of a chain of filters. Each is one aggregate (or a top-k) over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null


def panel_overview(df: DataFrame, entity: str = "gvkey", period: str = "fyear",
                   country: str = "loc", currency: str = "curcd") -> DataFrame:
    """Rows, columns, distinct entities, first and last period, distinct countries and the
    sorted distinct currencies (a code list, bounded by the number of currencies)."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.countDistinct(entity).cast("long").alias("firms"),
        F.min(period).cast("int").alias("first_year"),
        F.max(period).cast("int").alias("last_year"),
        F.countDistinct(country).cast("long").alias("countries"),
        F.sort_array(F.collect_set(currency)).alias("currencies"),
    )


def period_counts(df: DataFrame, entity: str = "gvkey", period: str = "fyear") -> DataFrame:
    """Rows and distinct entities per period, ascending. Spark pre-aggregates by
    (period, entity), so a busy period never buffers its whole entity list in one task."""
    return (df.groupBy(period)
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.countDistinct(entity).cast("long").alias("firms"))
            .select(F.col(period).cast("int").alias(period), "rows", "firms")
            .orderBy(period))


def completeness(df: DataFrame, cols) -> DataFrame:
    """Percent of non-missing values (NaN counts as missing) per present column, in the given
    order, with a bar of one block per full five percent. One aggregate, then an unpivot."""
    cols = [c for c in cols if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_all")]
    aggs += [F.count(nan_to_null(F.col(c)) if dict(df.dtypes)[c] in ("double", "float")
                     else F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"{i + 1}, '{c}', `_n{i}`" for i, c in enumerate(cols))
    long = one.select("_all", F.expr(f"stack({len(cols)}, {pairs}) AS (position, variable, n)"))
    pct = F.lit(100.0) * F.col("n") / F.col("_all")
    return long.select(F.col("position").cast("int"), "variable", pct.alias("pct")).withColumn(
        "bar", F.repeat(F.lit("█"), F.floor(F.col("pct") / 5).cast("int")))


def preview(df: DataFrame, cols, order_by, n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, no full sort) with a 1-based row number."""
    order = [F.col(c).asc_nulls_last() for c in order_by]
    top = df.select(*cols).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *cols)


def top_values(df: DataFrame, col: str, k: int = 15, name: str = "rows") -> DataFrame:
    """The ``k`` most frequent non-null values, ranked by count then value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).cast("long").alias(name))
    order = [F.col(name).desc(), F.col(col).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      col, name)


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Row count per distinct value, NULL included as its own value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(name))


def attrition_from_counts(spark, counts: list[tuple[str, int]]) -> DataFrame:
    """The attrition table from rows kept after each step, given in step order."""
    rows = [(i + 1, name, int(n), 0 if i == 0 else int(counts[i - 1][1]) - int(n))
            for i, (name, n) in enumerate(counts)]
    return spark.createDataFrame(rows, "step_order int, step string, rows_kept bigint, "
                                       "rows_removed bigint")


def column_ranges(df: DataFrame, cols) -> DataFrame:
    """Minimum and maximum of each column over non-null values, one row per column."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `_lo{i}`, `_hi{i}`" for i, c in enumerate(cols))
    return one.select(F.expr(f"stack({len(cols)}, {pairs}) AS (variable, min, max)"))


def select_labelled(df: DataFrame, labels) -> DataFrame:
    """The given columns in the given order, each renamed to its display label (a label of
    ``None`` keeps the column's name). ``labels`` is a list of ``(column, label)`` pairs or a
    dict in display order."""
    pairs = list(labels.items()) if isinstance(labels, dict) else list(labels)
    missing = [c for c, _ in pairs if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    return df.select(*[F.col(c).alias(label if label is not None else c) for c, label in pairs])
