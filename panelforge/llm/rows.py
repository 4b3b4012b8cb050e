"""Rows with a number of their own, so that an operator can decide on narrow columns and then apply
its decision to whole rows, also where ids are null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def stored_table(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of Parquet files, each of which has a place of its own: as it is if it reads
    such files and at most filters them, and otherwise stored first."""
    plan = docs._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    plain = plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    return docs if plain else materialize(docs, "input")


def place(docs: DataFrame) -> Column:
    """File (a hash of its path) and position there of every row of a stored table. It stays the
    same in every reading, however many executors there are to share out the files."""
    kept = docs.metadataColumn("_metadata")
    return F.struct(F.xxhash64(kept["file_path"]).alias("file"), kept["row_index"].alias("at"))


def numbered(docs: DataFrame, name: str, **more: Column) -> DataFrame:
    """A stored table with ``doc_id``, the columns ``more``, and ``row_no``, which is unique. To find
    the rows in ``docs`` again, give their ``place`` as ``row_no``."""
    columns = {"row_no": F.monotonically_increasing_id()} | more
    return materialize(docs.select(
        "doc_id", *(column.alias(key) for key, column in columns.items())), name)


def whole(docs: DataFrame) -> DataFrame:
    """A stored table's rows by ``place`` (``row_no``), with all columns in the struct ``doc``, which
    keeps their names apart from an operator's."""
    return docs.select(F.struct("*").alias("doc"), place(docs).alias("row_no"))


def first_row() -> Column:
    """Aggregate: struct with the ``doc_id`` and ``row_no`` of the row with the smallest id; null
    ids come last, and of equal ids the first row counts."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The stored table ``docs`` but for the rows whose place is a ``row_no`` of ``dropped``."""
    return whole(docs).join(dropped.select("row_no"), "row_no", "left_anti").select("doc.*")
