"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits all vectors at the median of a random projection, then each half again, until a
leaf is small enough to compare all its vectors. A vector close to a split, relative to how the
projections spread there, also goes to the leaf on the other side of the closest one. Two vectors
that a tree parts anyway meet in one of the others. Cosines are checked within leaves, and links
from all leaves are united. Equal vectors count as one, so copies cannot fill a leaf.

A group that is larger than a leaf never meets as a whole. Its links join it all the same, but are
then counted anew over all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .graph import connected_components, local_components

TREES, LEAF_ROWS, OVERLAP, SEED = 12, 2048, 0.1, 5
MISSED = 0.001  # share of the pairs right at the limit that may never meet
PAIR_ROWS = 256
TILE_NUMBERS = 1 << 21  # components of all vectors in a tile, one side of the pairs of a task


@dataclass
class Forest:
    """Trees as flat arrays over nodes; the first nodes are the roots. A node's lower child is
    ``child``, its upper one the next; leaves have -1. Its size is a few numbers per leaf."""

    trees: int
    dimensions: int
    child: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    cut: list[float] = field(default_factory=list)
    band: list[float] = field(default_factory=list)

    def __post_init__(self):
        self.add(self.trees, 0)

    def add(self, nodes: int, depth: int) -> int:
        for values, value in ((self.child, -1), (self.depth, depth), (self.cut, 0.0), (self.band, 0.0)):
            values += [value] * nodes
        return len(self.child) - nodes

    def split(self, node: int, low: float, middle: float, high: float) -> None:
        self.cut[node], self.band[node] = middle, (high - low) / 2
        self.child[node] = self.add(2, self.depth[node] + 1)

    def projections(self, unit: np.ndarray, tree: int) -> np.ndarray:
        """Each vector's place along the tree's random direction for every depth."""
        random = np.random.default_rng([SEED, tree])
        return unit @ random.normal(size=(max(self.depth) + 1, self.dimensions)).T

    def leaves(self, unit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each tree, every vector's leaf, its second leaf (or the same) and its projections."""
        child, depth = np.array(self.child), np.array(self.depth)
        cut, band = np.array(self.cut), np.array(self.band)
        for tree in range(self.trees):
            along = self.projections(unit, tree)
            node = np.full(len(unit), tree)
            closest, other = np.ones(len(unit)), np.full(len(unit), -1)
            for spilled in (False, True):
                at = np.flatnonzero(child[node] >= 0)
                while len(at):
                    here = node[at]
                    past = along[at, depth[here]] - cut[here]
                    upper = past > 0
                    node[at] = child[here] + upper
                    if not spilled:
                        near = np.abs(past) / np.maximum(band[here], 1e-300)
                        nearer = near < closest[at]
                        closest[at[nearer]] = near[nearer]
                        other[at[nearer]] = (child[here] + ~upper)[nearer]
                    at = at[child[node[at]] >= 0]
                if not spilled:
                    home, node = node, np.where(other >= 0, other, node)
            yield home, node, along


def trees_needed(rows: int, leaf_rows: int, limit: float) -> int:
    """Trees in which all but ``MISSED`` of the pairs with a cosine of ``limit`` meet, ``TREES`` at least.

    The deeper a tree, the more often it parts a pair. How often is tried out on pairs of evenly
    spread vectors, whose places along a projection are normal with the cosine as correlation."""
    depth = max(0, int(np.ceil(np.log2(max(1, 2 * rows / leaf_rows)))))
    if not depth or limit >= 1:
        return TREES
    one, two = np.random.default_rng(SEED).normal(size=(2, 50_000, depth))
    two = limit * one + np.sqrt(1 - limit ** 2) * two
    band = NormalDist().inv_cdf(0.5 + OVERLAP / 2)
    paths = []
    for along in (one, two):
        other = along > 0
        closest, row = np.abs(along).argmin(1), np.arange(len(along))
        other[row, closest] ^= np.abs(along[row, closest]) < band
        paths.append((along > 0, other))
    meet = np.any([(a == b).all(1) for a in paths[0] for b in paths[1]], axis=0).mean()
    return max(TREES, int(np.ceil(np.log(MISSED) / np.log1p(-min(max(meet, 1e-4), 0.9999)))))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no component is null or not finite, and one isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors are padded with zeros."""
    flat, sizes = column.flatten().to_numpy().astype(float), np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), dimensions))
    rows[np.arange(dimensions) < sizes[:, None]] = flat
    rows /= np.abs(rows).max(1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow(vectors: DataFrame, dimensions: int, trees: int, leaf_rows: int) -> Forest:
    """Forest over the column ``embedding``. Each round splits all leaves with more than
    ``leaf_rows`` vectors at their medians, found by one aggregate over all rows."""
    forest, whole = Forest(trees, dimensions), set()
    while True:
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            depth = np.array(forest.depth)
            for batch in filter(len, batches):
                for home, other, along in forest.leaves(unit_vectors(batch.column(0), dimensions)):
                    at = np.flatnonzero(home != other)
                    leaf, row = np.concatenate([home, other[at]]), np.concatenate(
                        [np.arange(len(home)), at])
                    yield pa.record_batch({"leaf": leaf, "along": along[row, depth[leaf]]})

        marks = [0.5 - OVERLAP / 2, 0.5, 0.5 + OVERLAP / 2]
        large = (vectors.select("embedding").mapInArrow(placed, "leaf long, along double")
                 .groupBy("leaf").agg(F.count("*").alias("rows"),
                                      F.percentile_approx("along", marks, 1000).alias("marks"),
                                      F.max("along").alias("most"))
                 .filter(F.col("rows") > leaf_rows).collect())
        large = [row for row in large if row.leaf not in whole]
        for row in large:
            if row.marks[1] < row.most:
                forest.split(row.leaf, *row.marks)
            else:
                whole.add(row.leaf)
        if not large:
            return forest


def _leaf_links(limit: float, dimensions: int):
    """Links within one leaf. A pair that meets in several leaves counts in the first of them."""
    def links(key: tuple, table: pa.Table) -> pa.Table:
        leaf, table = key[0].as_py(), table.sort_by("node").combine_chunks()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        unit = unit_vectors(table["embedding"].chunk(0), dimensions)
        leaves = table["leaves"].chunk(0).flatten().to_numpy().reshape(len(node), -1, 2)
        found, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for start in range(0, len(node), PAIR_ROWS):
            near = unit[start:start + PAIR_ROWS] @ unit[start:].T >= limit
            left, right = np.nonzero(np.triu(near, 1))
            left, right = left + start, right + start
            if not len(left):
                continue
            root = local_components(len(node), np.concatenate([np.arange(len(node)), left]),
                                    np.concatenate([root, right]))
            first = np.ones(len(left), bool)
            for tree in range(leaves.shape[1]):
                for a in leaves[left, tree].T:
                    for b in leaves[right, tree].T:
                        first &= (a != b) | (a >= leaf)
            np.add.at(found, left[first], copies[right[first]])
            np.add.at(found, right[first], copies[left[first]])
        at = np.flatnonzero((found > 0) | (root != np.arange(len(node))))
        return pa.table({"a": node[at], "b": node[root[at]], "links": found[at]})

    return links


def _tile_links(limit: float, dimensions: int):
    """Links between two tiles of a group, or within one, as part counts of each vector.

    Angles to the second tile's centre settle most pairs of a tight group: two vectors are at most
    as far apart as the sum of their angles, and at least as far as the difference. Only pairs that
    this leaves open are compared."""
    widest, slack = np.arccos(np.clip(limit, -1, 1)), 1e-6

    def links(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        table = table.combine_chunks()
        tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
        copies = table["copies"].to_numpy().astype(float)
        unit = unit_vectors(table["embedding"].chunk(0), dimensions)
        centre = unit[tile == high].sum(0)
        angle = np.arccos(np.clip(unit @ centre / max(np.linalg.norm(centre), 1e-300), -1, 1))
        order = np.argsort(angle)
        left, right = order[tile[order] == low], order[tile[order] == high]
        others, weight, apart = unit[right], copies[right], angle[right]
        found, back = np.zeros(len(node)), np.zeros(len(right))
        for start in range(0, len(left), PAIR_ROWS):
            rows = left[start:start + PAIR_ROWS]
            nearest, farthest = angle[rows[0]], angle[rows[-1]]
            sure = np.searchsorted(apart, widest - slack - farthest, "right")
            first = max(sure, np.searchsorted(apart, nearest - widest - slack))
            last = max(first, np.searchsorted(apart, farthest + widest + slack, "right"))
            near = unit[rows] @ others[first:last].T >= limit
            if low == high:
                own = np.arange(max(start, first), min(start + len(rows), last))
                near[own - start, own - first] = True
            near = near.astype(float)
            found[rows] += weight[:sure].sum() + near @ weight[first:last]
            back[:sure] += copies[rows].sum()
            back[first:last] += copies[rows] @ near
        if low == high:
            found -= copies
        else:
            found[right] += back
        return pa.table({"node": node, "links": found.astype(np.int64)})

    return links


def group_links(members: DataFrame, limit: float, dimensions: int, tile_rows: int) -> DataFrame:
    """``node`` and ``links`` (copies of other vectors in its group with a cosine of ``limit`` or
    more) of every row of ``members``: ``component``, ``rows`` (the group's size), ``node``,
    ``copies`` and ``embedding``.

    A group is dealt into tiles of about ``tile_rows`` vectors, and each pair of tiles is a task."""
    tiles = F.ceil(F.col("rows") / tile_rows)
    return (members.withColumn("tile", F.pmod(F.xxhash64("node"), tiles))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
            .select("component", F.least("tile", "other").alias("low"),
                    F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "embedding")
            .groupBy("component", "low", "high")
            .applyInArrow(_tile_links(limit, dimensions), "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_vectors(vectors: DataFrame, limit: float = 0.9, trees: int | None = None,
                 leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links`` (other
    vectors found with a cosine of ``limit`` or more), ``component_id`` (smallest ``vec_id``
    reachable over links) and ``kept`` (whether that is the row's own).

    Vectors that are null or zero or have a component that is null or not finite link with nothing.
    More trees find more of the pairs just above the limit; no pair below it is ever linked. Unless
    ``trees`` is given, their number follows from the table's size (see ``trees_needed``)."""
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding"))
                          .alias("embedding"))
    distinct = materialize(
        rows.filter("embedding IS NOT NULL").groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    dimensions, size = distinct.agg(F.max(F.size("embedding")), F.count("*")).first()
    dimensions, trees = dimensions or 1, trees or trees_needed(size, leaf_rows, limit)
    forest = grow(distinct, dimensions, trees, leaf_rows)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            both = [np.stack(pair[:2], 1)
                    for pair in forest.leaves(unit_vectors(batch.column("embedding"), dimensions))]
            leaves = np.stack(both, 1)
            held = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * 2 * trees, leaves.ravel())
            for home, other in (pair.T for pair in both):
                for leaf, at in ((home, slice(None)), (other, home != other)):
                    rows = np.arange(len(batch))[at]
                    taken = batch.take(pa.array(rows))
                    yield pa.record_batch({"leaf": leaf[at], "leaves": held.take(pa.array(rows)),
                                           **{name: taken.column(name) for name in taken.schema.names}})

    kind = distinct.schema["embedding"].dataType.simpleString()
    links = materialize(
        distinct.select("node", "copies", "embedding")
        .mapInArrow(placed, f"leaf long, leaves array<long>, node long, copies long, embedding {kind}")
        .groupBy("leaf").applyInArrow(_leaf_links(limit, dimensions), "a long, b long, links long"),
        "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = (distinct.join(connected_components(links), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    large = materialize(groups.groupBy("component").agg(F.count("*").alias("rows"))
                        .filter(F.col("rows") > leaf_rows), "large-groups")
    if not large.isEmpty():
        members = groups.join(F.broadcast(large), "component")
        whole = materialize(group_links(members, limit, dimensions, max(1, TILE_NUMBERS // dimensions)),
                            "group-links")
        counts = counts.join(whole, "node", "left_anti").union(whole)
    groups = groups.join(counts, "node", "left")
    heads = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = materialize(groups.join(heads, "component").select(
        "embedding", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
