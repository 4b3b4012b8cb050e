"""Result tables as CSV: one file with a header, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table_csv(df: DataFrame, path: str, headers: dict | None = None,
                    order_by: str | None = None) -> str:
    """Write a small result table as a single CSV file with a header row. ``headers`` renames
    columns for the file only (display labels such as ``(1) OLS``). A NULL cell is written
    empty; an empty string is written as ``""``."""
    out = df.orderBy(order_by) if order_by else df
    if headers:
        out = out.toDF(*[headers.get(c, c) for c in out.columns])
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_table_csv(spark: SparkSession, path: str, schema: str,
                   blank_nulls: bool = True) -> DataFrame:
    """Read a CSV table with a header under the given schema (positional, so display headers
    map back to plain names). With ``blank_nulls`` every NULL text cell reads as ''."""
    df = spark.read.option("header", True).schema(schema).csv(path)
    if blank_nulls:
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        df = df.na.fill("", subset=text)
    return df
