"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers split the same bytes. Where tokens of both end, the bytes are cut into groups, and
tokens whose bytes overlap are linked. Most tokens have a partner with the very same bytes, which is
known beforehand for the whole vocabulary. Such pairs are counted in vectors of the vocabulary's
length; only the others are counted by a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .packing import LONG_PIECE, SPLIT, _byte_of_character

BROADCAST_PAIRS = 1_000_000
BATCH_CHARACTERS = 1 << 22
ALIGNED = ("row_no long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "groups_sha256 string, same array<int>, same_links array<int>, pairs array<long>, "
           "pair_links array<int>")


@dataclass(frozen=True)
class Tokenizers:
    """Two tokenizers with the bytes of their tokens; ``same`` has for every id of the first the id of
    the second with the same bytes, or -1."""

    fast: tiktoken.Encoding
    steady: tokenizers.Tokenizer
    pieces: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    same: np.ndarray

    def a_ids(self, text: str) -> list[int]:
        """Ids of the first tokenizer. Its faster form takes long for texts with a very long run."""
        if len(text) > LONG_PIECE and (
                max(map(len, text.split()), default=0) > LONG_PIECE or " " * LONG_PIECE in text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@cache
def load(byte_level: str, pieces: str) -> Tokenizers:
    """Tokenizers from a byte-level BPE file and a SentencePiece model file."""
    with open(byte_level, encoding="utf-8") as file:
        spec = json.load(file)
    special, spelled = {t["content"] for t in spec["added_tokens"]}, _byte_of_character()
    ranks = {bytes(spelled[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    steady = tokenizers.Tokenizer.from_file(byte_level)
    steady.encode_special_tokens = True  # in a text, their names are plain text
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
               model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]
    ids = [i for i in range(len(b_bytes)) if not (model.is_control(i) or model.is_unknown(i))]
    # A byte's own token is used only where no piece has that byte.
    known = {b_bytes[i]: i for i in sorted(ids, key=model.is_byte, reverse=True)}
    a_bytes = [b""] * (max(ranks.values(), default=0) + 1)
    for token, i in ranks.items():
        a_bytes[i] = token
    return Tokenizers(tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
                      steady, model, a_bytes, b_bytes,
                      np.array([known.get(token, -1) for token in a_bytes]))


def written_groups(a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray,
                   cuts: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``, the ids in decimal."""
    a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
    a_before = np.searchsorted(a_group, b_group, "right")  # first-tokenizer ids written before an id
    b_before = np.searchsorted(b_group, a_group)
    ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    a_at, b_at = np.arange(len(a)) + b_before, np.arange(len(b)) + a_before
    ids[a_at], ids[b_at] = a, b
    mark[a_at[np.append(a_group[1:] != a_group[:-1], True)]] = ord("|")
    mark[b_at[np.append(b_group[1:] != b_group[:-1], True)]] = ord(";")
    powers = 10 ** np.arange(len(str(ids.max())) - 1, -1, -1)
    digits = (ids[:, None] // powers % 10 + ord("0")).astype(np.uint8)
    digits[(ids[:, None] < powers) & (powers > 1)] = 0
    return np.column_stack([digits, mark])[:-1].ravel().tobytes().replace(b"\0", b"") + \
        digits[-1].tobytes().replace(b"\0", b"")


def _aligner(byte_level: str, pieces: str, keep_groups: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load(byte_level, pieces)
        a_size, b_size = (np.array([*map(len, x)]) for x in (both.a_bytes, both.b_bytes))
        none = np.empty(0, np.int64)

        def aligned(text: str) -> tuple:
            data = f" {text}".encode()
            b_ids = both.pieces.encode(text, num_threads=1) if text else []
            if not b_ids or b"".join([both.b_bytes[i] for i in b_ids]) != data:
                return 0, 0, 0, 0, None, "", none, none, none, none
            a, b = np.array(both.a_ids(f" {text}")), np.array(b_ids)
            a_end, b_end = a_size[a].cumsum(), b_size[b].cumsum()
            cuts = np.intersect1d(a_end, b_end, assume_unique=True)
            groups = written_groups(a, b, a_end, b_end, cuts)
            # Each token overlaps a run of the other tokenizer's tokens.
            first = np.searchsorted(b_end, a_end - a_size[a], "right")
            links = np.searchsorted(b_end, a_end) - first + 1
            left = np.repeat(a, links)
            right = b[np.arange(len(left)) - np.repeat(links.cumsum() - links - first, links)]
            plain = both.same[left] == right
            same = np.unique(left[plain], return_counts=True)
            pairs = np.unique((left[~plain] << 32) + right[~plain], return_counts=True)
            return (len(a), len(b), len(cuts), len(left), groups.decode() if keep_groups else None,
                    hashlib.sha256(groups).hexdigest(), *same, *pairs)

        def batch(found: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*found)]
            types = [pa.int64()] * 6 + [pa.string()] * 2
            lists = [(columns[i], kind) for i, kind in zip(
                range(8, 12), (pa.int32(), pa.int32(), pa.int64(), pa.int32()))]
            return pa.record_batch(
                [pa.array(values, kind) for values, kind in zip(columns, types)] +
                [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()),
                                          pa.array(np.concatenate(values)).cast(kind))
                 for values, kind in lists],
                names=[column.split()[0] for column in ALIGNED.split(", ")])

        for read in batches:
            held, size = [], 0
            for row_no, doc_id, text in zip(read.column(0).to_pylist(), read.column(1).to_pylist(),
                                            read.column(2)):
                text = text.as_py() or ""
                held.append((row_no, doc_id, *aligned(text)))
                size += len(text)
                if size > BATCH_CHARACTERS:
                    yield batch(held)
                    held, size = [], 0
            if held:
                yield batch(held)

    return rows


def _count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts by token, summed up in a vector that is as long as the vocabulary."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        found[:len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield pa.record_batch({"a": used, "documents": total[used]})


def align(docs: DataFrame, byte_level: str, pieces: str,
          keep_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """Alignment of two tokenizers over the texts of ``docs`` (``doc_id``, ``text``).

    ``byte_level`` is the file of a byte-level BPE tokenizer, which reads a space and the text;
    ``pieces`` is that of a SentencePiece model, which adds the space itself. Returns two tables:

    * every document's tokens by either tokenizer (``n_a``, ``n_b``), its ``groups`` (null without
      ``keep_groups``) with their number and SHA-256, its links, how many of these are the most common
      one of their first token (``n_best``), and the sum of the links' counts (``count_sum``);
    * every linked pair ``a``, ``b`` with the number of documents that hold it.

    Null and empty texts, and texts that the second tokenizer can't spell (such as those with the
    character that it writes for a space), have zeros and an empty checksum. Every row counts as a
    document, whatever its id."""
    stored = materialize(
        docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long"), "text")
        .mapInArrow(_aligner(byte_level, pieces, keep_groups), ALIGNED), "aligned")
    same = load(byte_level, pieces).same
    plain = (stored.select("same").mapInArrow(_count_same, "a long, documents long")
             .groupBy("a").agg(F.sum("documents").alias("documents")).toPandas())
    documents = np.zeros(len(same), np.int64)
    documents[plain["a"].to_numpy(int)] = plain["documents"]
    irregular = materialize(stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("documents")), "pairs")
    token = F.shiftright("pair", 32)
    top = irregular.groupBy(token.alias("a")).agg(F.max("documents").alias("documents")).toPandas()
    best = documents.copy()
    at = top["a"].to_numpy(int)
    best[at] = np.maximum(best[at], top["documents"].to_numpy(int))

    @F.arrow_udf("struct<best: long, sum: long>")
    def of_same(ids: pa.Array, links: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(ids)), np.diff(ids.offsets.to_numpy()))
        token, times = ids.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
        sums = np.zeros((2, len(ids)), np.int64)
        np.add.at(sums[0], row, times * (documents[token] == best[token]))
        np.add.at(sums[1], row, times * documents[token])
        return pa.StructArray.from_arrays([*map(pa.array, sums)], ["best", "sum"])

    # The vocabulary bounds the number of first tokens, so their highest counts fit in a literal table.
    highest = docs.sparkSession.createDataFrame(
        [(int(a), int(best[a])) for a in at], "a long, highest long")
    counts = irregular.join(F.broadcast(highest), token == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    if irregular.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    others = (stored.select("row_no", F.explode(F.arrays_zip("pairs", "pair_links")).alias("x"))
              .select("row_no", F.col("x.pairs").alias("pair"), F.col("x.pair_links").alias("links"))
              .join(counts, "pair").groupBy("row_no")
              .agg(F.sum(F.col("links") * F.col("best")).alias("best"),
                   F.sum(F.col("links") * F.col("documents")).alias("sum")))
    either = lambda name: F.col(f"same.{name}") + F.coalesce(F.col(name), F.lit(0))
    aligned = (stored.select("row_no", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups",
                             "groups_sha256", of_same("same", "same_links").alias("same"))
               .join(others, "row_no", "left")
               .select("doc_id", "n_a", "n_b", "n_groups", "n_links", either("best").alias("n_best"),
                       either("sum").alias("count_sum"), "groups", "groups_sha256"))
    regular = docs.sparkSession.createDataFrame(
        [(int(a), int(same[a]), int(documents[a])) for a in np.flatnonzero(documents)],
        "a long, b long, documents long")
    return aligned, regular.union(irregular.select(
        token.alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "documents"))
