"""Packing token sequences into training windows with bounded memory.

Every partition keeps a fixed number of open windows. A document's tokens fill whole windows first;
what remains goes into the open window that it fills best. If it fits into none, it tops up the
fullest, which is then complete, and its rest opens a new window. At the end a partition is left
with less than one window; the partitions' remainders are merged group by group, and the last of
them becomes windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

WINDOW = 2048
OPEN_WINDOWS = 64
END_OF_TEXT = 1
MERGED_AT_ONCE = 256
WINDOWS_AT_ONCE = 256
LONG_PIECE = 2000
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PIECES = ("doc_id long, start long, length long, ids_crc32 long, ids array<int>, doc_tokens long, "
          "sequence_id long, offset long, rest long")


def _byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the others as the
    characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@cache
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Function from a text to its token ids by the byte-level BPE tokenizer file at ``path``.

    The file's vocabulary is in merge order, so the faster of the two encoders gives the same ids;
    texts with a very long unbroken run go to the one whose time doesn't grow with its square."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    spelled = _byte_of_character()
    ranks = {bytes(spelled[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
             if piece not in special}
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    steady = cache(lambda: tokenizers.Tokenizer.from_file(path))  # rarely needed

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_PIECE and (
                max(map(len, text.split()), default=0) > LONG_PIECE or " " * LONG_PIECE in text):
            return np.array(steady().encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode(text, allowed_special="all"), np.uint32)

    return encode


def cut(pieces: list[tuple], lengths: list[int]) -> Iterator[list[tuple]]:
    """Consecutive windows of the given lengths from ``(document, start, ids)`` pieces, which are
    cut where a window ends."""
    left = pieces[::-1]
    for length in lengths:
        window = []
        while length:
            document, start, ids = left.pop()
            if len(ids) > length:
                left.append((document, start + length, ids[length:]))
                ids = ids[:length]
            window.append((document, start, ids))
            length -= len(ids)
        yield window


class Packer:
    """The open windows of one partition. ``place`` yields each window that gets complete."""

    def __init__(self, window: int = WINDOW, most_open: int = OPEN_WINDOWS):
        self.window, self.most_open = window, most_open
        self.open: list[tuple[int, list[tuple]]] = []

    def place(self, document, ids: np.ndarray) -> Iterator[list[tuple]]:
        start = len(ids) // self.window * self.window
        yield from cut([(document, 0, ids)], [self.window] * (start // self.window))
        ids = ids[start:]
        fits = [(-used, i) for i, (used, _) in enumerate(self.open)
                if used + len(ids) <= self.window]
        used, held = 0, []
        if fits:
            used, held = self.open.pop(min(fits)[1])
        elif len(self.open) == self.most_open:
            used, held = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            room = self.window - used
            yield [*held, (document, start, ids[:room])]
            used, held, start, ids = 0, [], start + room, ids[room:]
        if used + len(ids) == self.window:
            yield [*held, (document, start, ids)]
        elif len(ids):
            self.open.append((used + len(ids), [*held, (document, start, ids)]))
        elif used:
            self.open.append((used, held))

    def close(self) -> tuple[list[list[tuple]], list[tuple]]:
        """Complete windows from all that is left, and the pieces that don't fill another."""
        pieces = [piece for _, held in self.open for piece in held]
        whole, rest = divmod(sum(used for used, _ in self.open), self.window)
        self.open = []
        *windows, last = cut(pieces, [self.window] * whole + [rest])
        return windows, last


def _batch(windows: list[list[tuple]], first_id: int | None, rest: int | None,
           keep_ids: bool) -> pa.RecordBatch:
    """Rows of ``PIECES``; ``first_id`` is the first window's sequence, ``rest`` marks pieces that
    are still to be merged."""
    rows = [(document, start, ids, window, offset) for window, pieces in enumerate(windows)
            for (document, start, ids), offset in zip(
                pieces, np.cumsum([0, *(len(p[2]) for p in pieces)]).tolist())]
    documents, starts, ids, window, offsets = zip(*rows) if rows else ((),) * 5
    longs = lambda values: pa.array(values, pa.int64())
    return pa.record_batch({
        "doc_id": longs([d[0] for d in documents]), "start": longs(starts),
        "length": longs([len(x) for x in ids]),
        "ids_crc32": longs([zlib.crc32(x.astype("<u4").tobytes()) for x in ids]),
        "ids": (pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
            pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)))
            if keep_ids else pa.nulls(len(ids), pa.list_(pa.int32()))),
        "doc_tokens": longs([d[1] for d in documents]),
        "sequence_id": longs([None if first_id is None else first_id + w for w in window]),
        "offset": longs(offsets), "rest": longs([rest] * len(ids))})


def _pack_partition(path: str, window: int, most_open: int, keep_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, part = encoder(path), Packer(window, most_open), TaskContext.get().partitionId()
        done, next_id = [], part << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_TEXT))
                done += packer.place((doc_id.as_py(), len(ids)), ids)
                if len(done) >= WINDOWS_AT_ONCE:
                    yield _batch(done, next_id, None, keep_ids)
                    done, next_id = [], next_id + len(done)
        windows, last = packer.close()
        yield _batch([*done, *windows], next_id, None, keep_ids)
        yield _batch([last], None, part, True)

    return pieces


def _merge(window: int, level: int, final: bool, keep_ids: bool):
    """Merge the remainders of up to ``MERGED_AT_ONCE`` partitions."""
    def merged(key: tuple, table: pa.Table) -> pa.Table:
        table, group = table.sort_by([("rest", "ascending"), ("offset", "ascending")]), key[0].as_py()
        ids = [np.array(x.as_py(), np.uint32) for x in table["ids"]]
        documents = zip(table["doc_id"].to_pylist(), table["doc_tokens"].to_pylist())
        pieces = [*zip(documents, table["start"].to_pylist(), ids)]
        whole, rest = divmod(sum(map(len, ids)), window)
        powers = [1 << i for i in range(window.bit_length(), -1, -1) if rest >> i & 1]
        windows = [*cut(pieces, [window] * whole + (powers if final else [rest]))]
        last = [] if final else [windows.pop()]
        return pa.Table.from_batches([
            _batch(windows, (level << 56) + (group << 32), None, keep_ids),
            _batch(last, None, group, True)])

    return merged


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, most_open: int = OPEN_WINDOWS,
         keep_ids: bool = True) -> DataFrame:
    """Pieces of the token sequences that hold every token of ``docs`` once.

    A document is its text's tokens by the tokenizer file and an end-of-text token; null and empty
    texts are that token alone. One row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` there. All sequences have ``window`` tokens, but
    for the last few, whose lengths are powers of two. Without ``keep_ids``, ``ids`` is null."""
    columns = ["doc_id", "start", "length", "ids_crc32", "ids", "doc_tokens", "sequence_id", "offset"]
    stored = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack_partition(tokenizer, window, most_open, keep_ids), PIECES), "pieces")
    packed, level, final = stored.filter("rest IS NULL").select(columns), 0, False
    while not final:
        rest = stored.filter("rest IS NOT NULL").withColumn(
            "part", F.floor(F.col("rest") / MERGED_AT_ONCE))
        level, final = level + 1, not rest.filter("part > 0").take(1)
        stored = materialize(rest.groupBy("part").applyInArrow(
            _merge(window, level, final, keep_ids), PIECES), "merged")
        packed = packed.union(stored.filter("rest IS NULL").select(columns))
    return packed
