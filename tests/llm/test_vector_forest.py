"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from panelforge.llm import vector_forest


def corpus():
    random = np.random.default_rng(1)
    centres = random.normal(size=(60, 16))
    rows = [c + random.normal(size=16) * s for c in centres for s in (0, 0.05, 0.2, 0.3)]
    rows += [centres[0] * 2, centres[0] * 3] + [centres[1]] * 30
    return [(1000 - i, [float(x) for x in row], i) for i, row in enumerate(rows)]


@pytest.mark.parametrize("leaf_rows", [2048, 60])
def test_links_match_all_pairs(spark, leaf_rows):
    rows = corpus()
    odd = [(1, None, 0), (2, [0.0] * 16, 0), (3, [float("nan")] * 16, 0), (4, [None] * 16, 0), (5, [], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node long")
    found = vector_forest.near_vectors(vectors, leaf_rows=leaf_rows).toPandas().set_index("vec_id")
    ids, unit = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    exact, got = near.sum(1) - 1, found.loc[ids]
    assert (got.n_links.to_numpy() <= exact).all() and got.n_links.sum() >= 0.98 * exact.sum()
    label = ids
    for _ in ids:
        label = np.where(near, label, 10**6).min(1)
    assert (got.component_id.to_numpy() == label).mean() > 0.98
    assert (found.loc[[1, 2, 3, 4, 5], "n_links"] == 0).all() and found.loc[[1, 2, 3, 4, 5], "kept"].all()


def test_pairs_at_the_limit_meet_in_deep_trees():
    depth, random = 14, np.random.default_rng(6)
    trees = vector_forest.trees_needed(2048 << depth - 1, 2048, 0.9)
    forest = vector_forest.Forest(trees, 64)
    for node in range(trees * (2 ** depth - 1)):
        forest.split(node, -0.1257, 0.0, 0.1257)
    one, two = random.normal(size=(2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two -= (one * two).sum(1, keepdims=True) * one
    two = 0.9 * one + np.sqrt(0.19) * two / np.linalg.norm(two, axis=1, keepdims=True)
    met = np.zeros(4000, bool)
    for home, other, _ in forest.leaves(np.vstack([one, two])):
        for a in (home, other):
            for b in (home, other):
                met |= a[:4000] == b[4000:]
    assert met.mean() > 0.995


def large_group():
    """Vectors around one centre, from all but equal to too far apart, some of them repeated."""
    random = np.random.default_rng(4)
    spread = np.repeat([0.02, 0.1, 0.14, 0.25], 200)[:, None]
    unit = random.normal(size=16) / 4 + random.normal(size=(800, 16)) * spread / 2
    return unit / np.linalg.norm(unit, axis=1, keepdims=True), random.integers(1, 4, 800)


def test_links_of_a_group_larger_than_a_leaf(spark):
    unit, copies = large_group()
    rows = [(i, [float(x) for x in unit[i]]) for i in np.repeat(np.arange(800), copies).tolist()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_forest.near_vectors(vectors, leaf_rows=60).toPandas().drop_duplicates("vec_id")
    found = found.set_index("vec_id").loc[range(800)]
    exact = (unit @ unit.T >= 0.9) @ copies - 1
    group = (found.component_id == found.component_id.mode()[0]).to_numpy()
    assert group.sum() > 600 and (found.n_links.to_numpy() == exact)[group].mean() > 0.98


@pytest.mark.parametrize("tile_rows", [10_000, 150])
def test_tiles_count_every_pair(spark, tile_rows):
    unit, copies = large_group()
    rows = [(7, 800, i, int(copies[i]), [float(x) for x in unit[i]]) for i in range(800)]
    rows += [(8, 3, 800 + i, 1, [0.0] * 15 + [1.0 + i]) for i in range(3)]
    members = spark.createDataFrame(
        rows, "component long, rows long, node long, copies long, embedding array<double>")
    for limit in (0.9, 0.99):
        found = dict(vector_forest.group_links(members, limit, 16, tile_rows).collect())
        exact = (unit @ unit.T >= limit) @ copies - copies
        assert [found[i] for i in range(803)] == [*exact.tolist(), 2, 2, 2]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_forest.near_vectors(empty).count() == 0
