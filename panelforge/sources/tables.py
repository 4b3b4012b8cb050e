"""Reading the study's input tables: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import nan_to_null_all


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """A panel table (clean panel or analysis sample), all columns, with NaN in floating-point
    columns read as NULL so that missing is one thing in every later step."""
    return nan_to_null_all(spark.read.parquet(path))


def write_panel(df: DataFrame, path: str) -> None:
    """Write a panel as Parquet, replacing what the path held."""
    df.write.mode("overwrite").parquet(path)
