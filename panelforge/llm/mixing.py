"""Mixing sources to target weights by entropy balancing.

Of all document rates that take a source's target number of words, the mix uses those with the
greatest entropy relative to taking each document once. They have the form
``exp(tilt x size / mean size)``, up to the most copies allowed, with one tilt per source, which
Newton's method finds on the convex dual. So the mix keeps as many different documents as the
number of words allows. Rates then become whole copies: from the longest document to the shortest, each
gets the whole numbers that the running sum of rates passes, which keeps each source's words within about
one document of its target.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .rows import numbered, place, stored_table, whole

WORD = r"[^\x20\x09-\x0D]+"
UNITS = 1_000_000  # rates are summed as whole millionths, so that reruns agree
MOST_STEPS = 200


def source_targets(sized: DataFrame, weights: tuple[float, ...], total_share: float,
                   most: float) -> DataFrame:
    """One row per source: ``number``, ``source``, ``source_size``, ``mean`` size and ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn. They share
    ``total_share`` of all words by weight; no target is above ``most`` times its source's size,
    and what is over goes to the others by weight."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.avg("size").alias("mean"))
    everything = Window.partitionBy()
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * most
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) * total_share
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("number", number).withColumn("limit", limit)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               F.col("number") % len(weights) + 1))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .drop("limit", "weight", "level"))


def _rate(most: float) -> Column:
    """Copies of a document, from its ``size`` and its source's ``tilt`` and ``mean``."""
    return F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(log(most))))


def balance(sized: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``number`` and ``tilt`` of every source with words, at which its rates take its target.

    Each Newton step, on the logarithm of the words taken, is one aggregate over the counts of
    equal sizes; a step that leaves the interval known to hold the solution is replaced by the
    interval's middle. A source whose target is the most it can give has an infinite tilt."""
    sizes = materialize(
        sized.filter("size > 0").join(targets, sized.source.eqNullSafe(targets.source))
        .groupBy("number", "size", "mean", "target", "source_size").count(), "sizes")
    start = F.when(F.col("target") >= F.col("source_size") * most * (1 - 1e-9), float("inf")) \
        .otherwise(F.log(F.col("target") / F.col("source_size")))
    state = sizes.select("number", "target", "source_size").distinct().select(
        "number", start.alias("tilt"), F.lit(float("-inf")).alias("low"),
        F.lit(float("inf")).alias("high"), F.lit(False).alias("done"))
    words, rate = F.col("count") * F.col("size"), _rate(most)
    for _ in range(MOST_STEPS):
        taken = sizes.join(state, "number").groupBy("number", "tilt", "low", "high", "target").agg(
            F.sum(words * rate).alias("taken"),
            F.sum(F.when(rate < most, words * rate * F.col("size") / F.col("mean"))
                  .otherwise(0.0)).alias("slope"))
        missing = F.col("target") - F.col("taken")
        newton = F.col("tilt") + F.log(F.col("target") / F.col("taken")) * F.try_divide(
            F.col("taken"), F.col("slope"))
        middle = (F.when(F.col("low") == float("-inf"), F.col("high") * 2 - 1)
                  .when(F.col("high") == float("inf"), F.col("low") * 2 + 1)
                  .otherwise((F.col("low") + F.col("high")) / 2))
        done = ((F.abs(missing) <= F.col("target") * 1e-6)
                | (F.col("high") - F.col("low") < 1e-9))
        state = materialize(
            taken.withColumn("low", F.when(missing > 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(missing <= 0, F.col("tilt")).otherwise(F.col("high")))
            .select("number", F.when(done, F.col("tilt")).when(
                (newton > F.col("low")) & (newton < F.col("high")), newton)
                .otherwise(middle).alias("tilt"), "low", "high", done.alias("done")), "tilts")
        if state.filter("not done").isEmpty():
            return state.select("number", F.round("tilt", 6).alias("tilt"))
    raise RuntimeError("the rates did not reach their targets")


def _copies(rows: DataFrame, weights: tuple[float, ...], total_share: float,
            most: int) -> DataFrame:
    """``rows`` (``row_no``, ``doc_id``, ``source``, ``size``, ``tie``) with their source's numbers
    and the ``copies`` that the mix takes of each."""
    targets = materialize(source_targets(rows, weights, total_share, most), "targets")
    tilts = balance(rows, targets, most)
    rated = (rows.join(targets, rows.source.eqNullSafe(targets.source))
             .drop(targets.source).join(tilts, "number", "left")
             .withColumn("rate", F.when(F.col("size") > 0, F.round(_rate(most) * UNITS))
                         .otherwise(0).cast("long")))
    falling = [F.col("size").desc(), "tie"]
    ranges = materialize(rated.repartitionByRange("number", *falling)
                         .withColumn("part", F.spark_partition_id()), "rates")
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("number", "part").agg(F.sum("rate").alias("sum"))
              .select("number", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0))
                      .alias("start")))
    within = Window.partitionBy("number", "part").orderBy(*falling, "row_no").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("passed") + UNITS // 2
    return (ranges.withColumn("passed", F.sum("rate").over(within))
            .join(starts, ["number", "part"])
            .withColumn("copies", F.floor(end / UNITS) - F.floor((end - F.col("rate")) / UNITS)))


def _sized(docs: DataFrame, **row_no: Column) -> DataFrame:
    return numbered(docs, "sizes", **row_no, source=F.col("source"), tie=F.xxhash64("doc_id", "text"),
                    size=F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mix_sizes(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
              most: int = 2) -> DataFrame:
    """What the mix takes of each row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` (its source's), ``taken`` words and ``copies``.

    Texts that are null or without words have size 0 and are not taken. Rows without a source form
    a source of their own. Repeated rows count each."""
    return _copies(_sized(docs), weights, total_share, most).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size"))
        .alias("taken"), "copies")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
        most: int = 2) -> DataFrame:
    """``docs`` with every row as often as the mix takes it. All columns stay as they are."""
    docs = stored_table(docs)
    taken = _copies(_sized(docs, row_no=place(docs)), weights, total_share, most).filter("copies > 0")
    return (whole(docs).join(taken.select("row_no", "copies"), "row_no")
            .select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc"))
            .select("doc.*"))
