"""Fixed effects in more than two ways, such as firm, country-year and industry-year together.

Entities are many and are removed by their means. The other effects have few levels (countries and
industries by year), whose number doesn't grow with the rows: what remains of their dummies after the
entity means is one square matrix over the levels, summed by the cluster and solved on the driver. Its
rank gives the exact degrees of freedom.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ..session import materialize
from .regression import WithinResult

MOST_LEVELS = 20_000  # the matrix over the levels then takes 3 GB on the driver


def _level_sums(n_effects: int, n_columns: int, size: int):
    """Sums over entities of the products of the levels' dummies and of those with the columns, all less
    the entity's means. A partition adds up its own and gives what isn't zero."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((size, size)), np.zeros((size, n_columns))
        for batch in batches:
            cells = batch.column(0)
            of = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
            flat = cells.flatten()
            level = flat.field("levels").flatten().to_numpy().reshape(-1, n_effects)
            count = flat.field("rows").to_numpy().astype(float)
            value = flat.field("sums").flatten().to_numpy().reshape(-1, n_columns)
            rows = np.bincount(of, count)
            mean = np.column_stack([np.bincount(of, column) for column in value.T]) / rows[:, None]
            for e in range(n_effects):
                np.add.at(sums, level[:, e], value - count[:, None] * mean[of])
                for other in range(n_effects):
                    np.add.at(products, (level[:, e], level[:, other]), count)
            held = np.bincount(of)
            for cells_each in np.unique(held):  # entities with equally many cells at once
                chosen = np.flatnonzero(held[of] == cells_each).reshape(-1, cells_each)
                levels = level[chosen].reshape(len(chosen), -1)
                weight = np.repeat(count[chosen], n_effects, 1)
                np.subtract.at(products, (levels[:, :, None], levels[:, None, :]),
                               weight[:, :, None] * weight[:, None, :] / rows[of[chosen[:, 0]], None, None])
        everything = np.column_stack([products, sums]).ravel()
        at = np.flatnonzero(everything)
        yield pa.record_batch({"at": at, "sum": everything[at]})

    return summed


def _solved(products: np.ndarray, sums: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Least-squares effects of the levels, and the number of levels that entities and other levels don't
    determine already."""
    left = np.diag(products)
    unit = np.where(left > 1e-10 * rows, 1 / np.sqrt(np.maximum(left, 1e-300)), 0.0)
    values, vectors = np.linalg.eigh(products * np.outer(unit, unit))
    free = values > 1e-10
    vectors = vectors[:, free]
    return unit[:, None] * (vectors @ ((vectors.T @ (unit[:, None] * sums)) / values[free][:, None])), int(free.sum())


def many_way_transform(df: DataFrame, cols: list[str], entity: str, effects: list[str]) -> WithinResult:
    """Residuals of the columns' least-squares projection on dummies for every ``entity`` and every value
    of each column of ``effects``. The result's ``absorbed`` is the rank of all dummies together.

    Rows with a null effect share one dummy. Repeated rows count each time. Raises if the effects have
    more than ``MOST_LEVELS`` values: the one with the most should be the entity."""
    spark, numbered, start = df.sparkSession, [], 0
    for name in effects:
        found = df.select(name).distinct().limit(MOST_LEVELS + 1).collect()
        if start + len(found) > MOST_LEVELS:
            raise ValueError(f"the effects have more than {MOST_LEVELS} levels")
        numbered.append([(row[0], start + i) for i, row in enumerate(found)])
        start += len(found)

    def with_levels(table: DataFrame, column: StructField, of_level) -> DataFrame:
        """``table`` with what belongs to its levels, one column for each effect. The number of levels is
        bounded, so they are broadcast."""
        for e, (name, levels) in enumerate(zip(effects, numbered)):
            kind = StructType([StructField(f"_value{e}", df.schema[name].dataType),
                               StructField(f"{column.name}{e}", column.dataType)])
            known = spark.createDataFrame([(value, of_level(at)) for value, at in levels], kind)
            table = table.join(F.broadcast(known), F.col(name).eqNullSafe(F.col(f"_value{e}")))
        return table

    z = [F.col(c).cast("double") for c in cols]
    levels = [f"_level{e}" for e in range(len(effects))]
    cells = (with_levels(df, StructField("_level", IntegerType()), int)
             .groupBy(entity, *levels).agg(F.count("*").alias("rows"), F.array(*map(F.sum, z)).alias("sums")))
    ent = materialize(cells.groupBy(entity).agg(F.collect_list(F.struct(
        F.array(*levels).alias("levels"), "rows", "sums")).alias("cells")), "entity_levels")
    width = start + len(cols)
    summed = np.zeros(start * width)
    for part in (ent.select("cells").mapInArrow(_level_sums(len(effects), len(cols), start), "at long, sum double")
                 .groupBy("at").agg(F.sum("sum").alias("sum")).toArrow().to_batches()):
        summed[part.column(0).to_numpy()] = part.column(1).to_numpy()
    summed = summed.reshape(start, width)
    rows = np.zeros(start)
    for r in (ent.select(F.inline("cells")).select(F.explode("levels").alias("level"), "rows")
              .groupBy("level").agg(F.sum("rows").alias("rows")).collect()):
        rows[r["level"]] = r["rows"]
    found, free = _solved(summed[:, :start], summed[:, start:], rows)
    entities = ent.count()

    adjusted = with_levels(df, StructField("_effect", ArrayType(DoubleType())), lambda at: found[at].tolist())
    adjusted = materialize(adjusted.select(entity, *[
        (zj - sum((F.col(f"_effect{e}")[j] for e in range(len(effects))), F.lit(0.0))).alias(c)
        for j, (zj, c) in enumerate(zip(z, cols))]), "level_effects_removed")
    means = adjusted.groupBy(entity).agg(*[F.avg(c).alias(f"_mean{j}") for j, c in enumerate(cols)])
    frame = adjusted.join(means, entity).select(
        entity, *[(F.col(c) - F.col(f"_mean{j}")).alias(c) for j, c in enumerate(cols)])
    nobs = int(rows.sum()) // len(effects)
    return WithinResult(frame, nobs, entities, start, 0, absorbed=entities + free)
