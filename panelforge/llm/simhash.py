"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in few bits are found by nodes of shared bits. A node is a mask and the
pattern that all its fingerprints show under it. With at most ``distance`` differing bits and
``distance + 2`` blocks of bits, two linked fingerprints agree on two whole blocks, so they meet in
a node that shares those blocks. A node with too many fingerprints is split the same way over its
remaining bits, so no task ever holds a large one, however many near copies a text has. Inside a
node the fingerprints stand in Gray order, where neighbours share most bits; groups of neighbours,
and groups of groups, keep the bits that all their members share, and two groups whose shared bits
already differ too often are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .graph import connected_components, local_components
from .rows import first_row, numbered, place, stored_table, without

NODE_ROWS = 2048
FAN_OUT = 16
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles (UTF-8, ASCII letters lower-cased): a bit is set
    if it is set in over half of the shingles' XXH64 (seed 42). A text with fewer words counts as
    one shingle; one without words has fingerprint 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = [*accumulate(len(part) + 1 for part in parts)]
    spans = [*zip([0, *ends], ends[words - 1:])] or [(0, len(joined) + 1)]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in spans[at:at + HASHES_AT_ONCE]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes())


def simhash(text: Column, words: int = 3) -> Column:
    """Column of fingerprints as signed longs; null texts count as empty."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (fingerprint(x.as_py() or b"", words) for x in texts.cast(pa.binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def child_masks(mask: int, distance: int) -> list[int]:
    """Masks of a node's children: the node's own bits and two blocks of the others."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    blocks = [sum(map(int, part)) for part in np.array_split(np.array(free, object), distance + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of Gray-ordered fingerprints (unsigned) within ``distance`` bits."""
    levels = [(bits, np.full(len(bits), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        pattern, shared = levels[-1]
        starts = np.arange(0, len(pattern), FAN_OUT)
        ones = np.bitwise_and.reduceat(pattern & shared, starts)
        zeros = np.bitwise_and.reduceat(~pattern & shared, starts)
        levels.append((ones, ones | zeros))
    left, right = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        pattern, shared = levels[depth]
        differ = (pattern[left] ^ pattern[right]) & shared[left] & shared[right]
        near = np.bitwise_count(differ) <= distance
        left, right = left[near], right[near]
        if depth:
            inner = np.arange(FAN_OUT)
            below = len(levels[depth - 1][0])
            left, right = (
                (left[:, None, None] * FAN_OUT + inner[:, None] + 0 * inner).ravel(),
                (right[:, None, None] * FAN_OUT + 0 * inner[:, None] + inner).ravel())
            inside = (left <= right) & (right < below)
            left, right = left[inside], right[inside]
    apart = left != right
    return left[apart], right[apart]


def node_pairs(node: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``distance`` bits and in the same node; ``node`` is ascending."""
    starts = np.flatnonzero(np.diff(node, prepend=node[0] - 1))
    sizes = np.diff(starts, append=len(node))
    small = np.repeat(sizes <= FAN_OUT, sizes)
    pairs = []
    for step in range(1, min(FAN_OUT, sizes.max())):
        differ = np.bitwise_count(bits[step:] ^ bits[:-step])
        at = np.flatnonzero((node[step:] == node[:-step]) & small[step:] & (differ <= distance))
        pairs.append((at, at + step))
    for start, size in zip(starts[sizes > FAN_OUT], sizes[sizes > FAN_OUT]):
        left, right = close_pairs(bits[start:start + size], distance)
        pairs.append((left + start, right + start))
    return tuple(np.concatenate([np.empty(0, int), *side]) for side in zip(*pairs)) or ((), ())


def _node_links(distance: int):
    """Links within nodes, from rows sorted by node and Gray rank. Linked fingerprints of a node
    are each tied to one of them, not all to one another."""
    def tied(rows: np.ndarray) -> pa.RecordBatch:
        node = np.cumsum((np.diff(rows[:, :2], axis=0, prepend=rows[:1, :2]) != 0).any(1))
        left, right = node_pairs(node, rows[:, 2].view(np.uint64), distance)
        root = local_components(len(rows), left, right)
        at = np.flatnonzero(root != np.arange(len(rows)))
        return pa.record_batch({"a": rows[at, 2], "b": rows[root[at], 2]})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rest = np.vstack([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
            last = len(rest) and np.argmax((rest[:, :2] == rest[-1, :2]).all(1))
            if last:
                yield tied(rest[:last])
                rest = rest[last:]
        if len(rest):
            yield tied(rest)

    return links


def near_links(prints: DataFrame, distance: int = 2, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct fingerprints in the column ``bits``
    which differ in at most ``distance`` bits."""
    rows = prints.select(F.lit(0).cast("long").alias("mask"), "bits")
    masks, found = [0], None
    while masks:
        children = {mask: child_masks(mask, distance) for mask in masks}
        steps = F.create_map(*(part for mask, kept in children.items() for part in (
            F.lit(_signed(mask)), F.array(*(F.lit(_signed(child)) for child in kept)))))
        nodes = rows.select(F.explode(steps[F.col("mask")]).alias("mask"), "bits").select(
            "mask", F.col("bits").bitwiseAND(F.col("mask")).alias("pattern"), "bits")
        masks = []
        if min(m.bit_count() for kept in children.values() for m in kept) < 64 - FAN_OUT // 2:
            large = materialize(nodes.groupBy("mask", "pattern").count()
                                .filter(F.col("count") > node_rows).drop("count"), "large-nodes")
            masks = [row.mask & (1 << 64) - 1 for row in large.select("mask").distinct().collect()]
        if masks:
            rows = nodes.join(large, ["mask", "pattern"], "left_semi").select("mask", "bits")
            nodes = nodes.join(large, ["mask", "pattern"], "left_anti")
        links = (nodes.repartition("mask", "pattern")
                 .sortWithinPartitions("mask", "pattern", gray_rank(F.col("bits")))
                 .select("mask", "pattern", "bits")
                 .mapInArrow(_node_links(distance), "a long, b long"))
        found = links if found is None else found.union(links)
    return found


def near_groups(rows: DataFrame, distance: int = 2) -> DataFrame:
    """Group of every distinct fingerprint: ``bits``, and ``first``, the group's first row.

    ``rows`` has the columns ``row_no``, ``doc_id`` and ``bits``. Two fingerprints are in one group
    if a chain of fingerprints leads from one to the other in steps of at most ``distance`` bits."""
    prints = materialize(rows.groupBy("bits").agg(first_row().alias("first")), "prints")
    linked = connected_components(near_links(prints, distance))
    members = prints.join(linked, prints.bits == linked.node, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    heads = materialize(members.groupBy("component").agg(F.min("first").alias("head")), "heads")
    return materialize(members.join(heads, "component").select(
        "bits", F.col("head").alias("first")), "groups")


def fingerprint_groups(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the row's near-duplicate group.

    Null and empty texts have fingerprint 0 and are grouped like any other. Repeated rows stay
    repeated. An empty table gives an empty result."""
    rows = numbered(docs, "simhash", bits=simhash(F.col("text"), words))
    return rows.join(near_groups(rows, distance), "bits").select(
        rows.doc_id, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``,
    and of equal ids one row. All columns are kept as they are, whatever their names."""
    docs = stored_table(docs)
    rows = numbered(docs, "simhash", row_no=place(docs), bits=simhash(F.col("text"), words))
    return without(docs, rows.join(near_groups(rows, distance), "bits")
                   .filter("row_no != first.row_no"))
