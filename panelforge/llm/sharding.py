"""Placement of rows on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size. Shards take
turns to claim their next free slot until none is left, so they hold almost equally many slots, and
a change in the list of shards moves few rows beyond those it must.
"""

from __future__ import annotations

from math import isqrt

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the owning shard for every slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need at least one name, each given once")
    if size < len(shards) or size < 2 or any(size % n == 0 for n in range(2, isqrt(size) + 1)):
        raise ValueError("the table's size must be a prime, and no less than the number of shards")
    at = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    skip = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            owner[at[shard]] = shard
            free -= 1
    return owner


def _placed(docs: DataFrame, shards: list[str], size: int) -> DataFrame:
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))],
        "slot long, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.select(F.struct("*").alias("doc"), F.pmod(key, F.lit(size).cast("long"))
                       .alias("slot")).join(F.broadcast(table), "slot")


def assign_shards(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id``, ``slot`` and ``shard`` (name) of every row of ``docs``.

    A row's slot comes from its ``doc_id``, so rows that repeat an id share a shard; rows without
    an id are spread by their text, and those without either lie in one slot. The broadcast table
    has ``size`` rows, whatever the number of documents."""
    return _placed(docs, shards, size).select("doc.doc_id", "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], size: int = TABLE_SIZE) -> None:
    """Write ``docs`` below ``path``, which must be new, as a folder ``shard=<name>`` of Parquet
    files for each shard. A column ``shard`` of ``docs`` is replaced."""
    placed = _placed(docs.drop("shard"), shards, size).select("shard", "doc.*")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
