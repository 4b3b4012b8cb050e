"""Which values of a firm-year were known at which time.

Every pull of the accounts source is kept. Successive pulls with the same values form one stretch of
time, so that the history holds a row per change instead of a copy per pull, and any past state of the
panel can be looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null


def value_history(records: DataFrame, written: DataFrame, items, entity: str = "gvkey",
                  period: str = "fyear", pull: str = "pull_id") -> DataFrame:
    """``item_values`` (the distinct values, ascending) of every firm-year and item, with the pull that
    they were ``known_from`` and the next one after them (``known_until``; null if they still hold).

    ``written`` has the pulls that count for each period; a pull without values for an item ends its
    stretch and gives no row. Missing values and NaN are none, rows without an entity are left out, and
    repeated records change nothing.

    Records are reduced to sets of values by partial aggregates, so that a firm that was re-sent very
    often doesn't burden one task; the windows then hold at most one row per pull."""
    by_period = Window.partitionBy(period).orderBy(pull)
    pulls = written.select(pull, F.col(period).cast("int").alias(period)).distinct().select(
        pull, period, F.row_number().over(by_period).alias("_place"),
        F.lead(pull).over(by_period).alias("_next"))
    values = F.array(*[F.struct(F.lit(item).alias("item"), (nan_to_null(F.col(item)) + 0.0).alias("value"))
                       for item in items])
    key = [entity, period, "item"]
    held = (records.where(F.col(entity).isNotNull())
            .select(pull, entity, F.col(period).cast("int").alias(period), F.inline(values))
            .where("value IS NOT NULL")
            .groupBy(pull, *key).agg(F.sort_array(F.collect_set("value")).alias("item_values"))
            .join(pulls, [pull, period]))
    stretch = Window.partitionBy(*key).orderBy("_place")
    same = ((F.lag("_place").over(stretch) == F.col("_place") - 1)
            & (F.lag("item_values").over(stretch) == F.col("item_values")))
    starts = F.sum(F.when(same, 0).otherwise(1)).over(stretch)
    return (held.withColumn("_stretch", starts).groupBy(*key, "_stretch")
            .agg(F.min(pull).alias("known_from"), F.max_by("_next", "_place").alias("known_until"),
                 F.first("item_values").alias("item_values"))
            .select(*key, "known_from", "known_until", "item_values"))


def _known(time: Column) -> Column:
    until = F.col("known_until")
    return (F.col("known_from") <= time) & (until.isNull() | (until > time))


def known_at(history: DataFrame, time: str) -> DataFrame:
    """State of the panel at a time: the rows of ``value_history`` that held then. A time is written
    like a pull's name, or as the beginning of one: a date stands for its first moment."""
    return history.where(_known(F.lit(time))).drop("known_from", "known_until")


def join_known(asked: DataFrame, history: DataFrame, time: str, entity: str = "gvkey",
               period: str = "fyear") -> DataFrame:
    """``asked`` with each item and its values that were known of the row's firm-year at its column
    ``time``: one result per known item, or one with nulls if nothing was known."""
    then = history.select(F.col(entity).alias("_entity"), F.col(period).alias("_period"), "item",
                          "item_values", "known_from", "known_until")
    same = (F.col(entity) == F.col("_entity")) & (F.col(period) == F.col("_period"))
    return asked.join(then, same & _known(F.col(time)), "left").select(
        *asked.columns, "item", "item_values")
