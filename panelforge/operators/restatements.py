"""What changed between successive pulls of the same firm-years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null


def pull_restatements(records: DataFrame, written: DataFrame, items, entity: str = "gvkey",
                      period: str = "fyear", pull: str = "pull_id") -> DataFrame:
    """Firm-years that a pull added, dropped or restated against the pull before it.

    ``written`` has the pulls and periods to compare; the pull before is the latest earlier one with
    the same period. An item is restated if both pulls have values for it and their distinct values
    differ; a missing value is none. Rows without an entity are left out, and repeated records
    change nothing.

    Every value is marked with the pulls that have it, by one aggregate over (firm-year, item,
    value), so that no task gathers the values of a firm-year, however often it was re-sent."""
    earlier = F.lag(pull).over(Window.partitionBy(period).orderBy(pull))
    pairs = (written.select(pull, F.col(period).cast("int").alias(period)).distinct()
             .withColumn("earlier", earlier).where("earlier IS NOT NULL"))
    sides = pairs.select(F.col(pull).alias("later"), "earlier", period, F.explode(F.array(
        F.struct(F.col(pull).alias("source"), F.lit(True).alias("new")),
        F.struct(F.col("earlier").alias("source"), F.lit(False).alias("new")))).alias("side")).select(
        "later", "earlier", period, "side.*")
    # Item -1 stands for the record itself, which may have no values at all.
    values = F.array(F.struct(F.lit(-1).alias("item"), F.lit(0.0).alias("value")), *[
        F.struct(F.lit(i).alias("item"), nan_to_null(F.col(c)).alias("value"))
        for i, c in enumerate(items)])
    firm_year = ["later", "earlier", entity, period]
    held = (records.where(F.col(entity).isNotNull())
            .select(F.col(pull).alias("source"), entity, F.col(period).cast("int").alias(period),
                    F.explode(values).alias("x"))
            .select("source", entity, period, "x.*").where("value IS NOT NULL")
            .join(sides, ["source", period])
            .groupBy(*firm_year, "item", "value")
            .agg(F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old"))
            .groupBy(*firm_year, "item")
            .agg(F.bool_or("new").alias("new"), F.bool_or("old").alias("old"),
                 F.bool_or(F.col("new") != F.col("old")).alias("differs")))
    restated = F.col("new") & F.col("old") & F.col("differs")
    changed = held.groupBy(*firm_year).agg(
        F.bool_or("new").alias("new"), F.bool_or("old").alias("old"),
        F.array_compact(F.array(*[F.when(F.bool_or((F.col("item") == i) & restated), c)
                                  for i, c in enumerate(items)])).alias("restated_items"))
    change = (F.when(~F.col("old"), "added").when(~F.col("new"), "dropped")
              .when(F.size("restated_items") > 0, "restated"))
    return changed.withColumn("change", change).where("change IS NOT NULL").select(
        F.col("later").alias(pull), F.col("earlier").alias(f"earlier_{pull}"), entity, period,
        "change", "restated_items")
