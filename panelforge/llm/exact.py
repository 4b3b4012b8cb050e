"""Exact duplicates of long texts by content-defined chunks.

A text is cut where a rolling hash of its last bytes hits a pattern, so equal passages give equal
chunks wherever they stand. Each distinct chunk moves through one shuffle, which proves that its
identifier stands for one content only. Documents are then compared by their recipes, the ordered
lists of chunk identifiers; a recipe has some bytes where the text has thousands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import first_row, numbered, place, stored_table, without

SHORTEST, LONGEST, USUAL_BITS = 512, 16384, 11
WINDOW = 32
BYTES_AT_ONCE = 1 << 22
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def normalised(text: bytes) -> bytes:
    """The text with each run of ASCII white space as one space."""
    if not text:
        return b""
    ends = b" \t\n\v\f\r"
    words = text.split()
    if not words:
        return b" "
    return (b" " * (text[0] in ends)) + b" ".join(words) + (b" " * (text[-1] in ends))


def cut_points(text: bytes) -> list[int]:
    """Ends of the text's chunks. Where a chunk ends depends on the chunk's own bytes only."""
    found = []
    for start in range(0, len(text), BYTES_AT_ONCE):
        begin = max(0, start - WINDOW)
        rolling = GEAR[np.frombuffer(text[begin:start + BYTES_AT_ONCE], np.uint8)]
        for step in (1, 2, 4, 8, 16):
            rolling[step:] += rolling[:-step] << np.uint32(step)
        hits = np.flatnonzero(rolling >> np.uint32(32 - USUAL_BITS) == 0) + begin + 1
        found += hits[hits > start].tolist()
    ends, last = [], 0
    for hit in [*found, len(text)]:
        while hit - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if hit - last >= SHORTEST or hit == len(text) > last:
            ends.append(last := hit)
    return ends


def chunks(text: bytes) -> list[bytes]:
    """The text's chunks in order; an empty text has none."""
    ends = cut_points(text) if len(text) > SHORTEST else [len(text)] * bool(text)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (normalised(x.as_py() or b"") for x in column.cast(pa.binary()))


def recipe(text: Column, id_bytes: int) -> Column:
    """Struct of ``sha256`` (of the normalised text) and ``parts`` (its chunks' identifiers)."""
    @F.arrow_udf("sha256 string, parts array<binary>")
    def recipes(texts: pa.Array) -> pa.Array:
        sums, parts = [], []
        for x in _texts(texts):
            sums.append(hashlib.sha256(x).hexdigest())
            parts.append([hashlib.blake2b(c, digest_size=id_bytes).digest() for c in chunks(x)])
        return pa.StructArray.from_arrays(
            [pa.array(sums, pa.string()), pa.array(parts, pa.list_(pa.binary()))],
            ["sha256", "parts"])

    return recipes(text)


def chunk_store(docs: DataFrame, id_bytes: int) -> DataFrame:
    """Every distinct chunk of the texts, once: ``part`` (identifier) and ``content``."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {c for x in _texts(batch.column(0)) for c in chunks(x)}
            yield pa.record_batch({
                "part": pa.array([hashlib.blake2b(c, digest_size=id_bytes).digest() for c in seen],
                                 pa.binary()),
                "content": pa.array(seen, pa.binary())})

    return docs.select("text").mapInArrow(store, "part binary, content binary").distinct()


def verified_id_bytes(docs: DataFrame, id_bytes: int = 16) -> int:
    """The identifier length, from ``id_bytes`` up, at which no two different chunks of ``docs``
    share an identifier, shown by comparing the chunks themselves."""
    while id_bytes <= 64:
        clashes = chunk_store(docs, id_bytes).groupBy("part").count().filter("count > 1")
        if clashes.isEmpty():
            return id_bytes
        id_bytes *= 2
    raise ValueError("different chunks share their longest identifiers")


def _copies(rows: DataFrame) -> DataFrame:
    """``rows`` (``row_no``, ``doc_id``, ``parts``, ...) with ``group_size`` and ``first`` (row) of
    those whose recipe occurs more than once; null for the others."""
    groups = materialize(
        rows.groupBy("parts").agg(F.count("*").alias("group_size"), first_row().alias("first"))
        .filter("group_size > 1"), "copies")
    return rows.join(groups, "parts", "left")


def exact_copies(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """One row per row of ``docs``, dropped ones too: ``doc_id``, ``keep_id`` (smallest ``doc_id``
    with the same text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal if they match after each run of white space is one space; null counts as
    empty. Of rows that repeat the smallest ``doc_id`` too, one is kept. Ids that are null come
    after all others."""
    cut = recipe(F.col("text"), verified_id_bytes(docs, id_bytes))
    rows = numbered(docs, "recipes", cut=cut).select("doc_id", "row_no", "cut.*")
    single = F.col("group_size").isNull()
    return _copies(rows).select(
        rows.doc_id, F.when(single, rows.doc_id).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (single | (F.col("row_no") == F.col("first.row_no"))).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """``docs`` without the rows that ``exact_copies`` doesn't keep. All columns stay as they are,
    whatever their names."""
    docs = stored_table(docs)
    cut = recipe(F.col("text"), verified_id_bytes(docs, id_bytes))
    rows = numbered(docs, "recipes", row_no=place(docs), parts=cut["parts"])
    return without(docs, _copies(rows).filter("row_no != first.row_no"))
