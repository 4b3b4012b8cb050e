"""Mixing sources: targets, tilts and whole copies."""

import random

from panelforge.llm import mixing


def targets(sizes, weights, share, most):
    """Targets by resharing what is over a source's limit until nothing is."""
    total, fixed = share * sum(sizes), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        rest, weight = total - sum(fixed.values()), sum(weights[i] for i in free)
        over = {i: most * sizes[i] for i in free if rest * weights[i] / weight > most * sizes[i]}
        if not over:
            return fixed | {i: rest * weights[i] / weight for i in free}
        fixed |= over


def corpus():
    draw = random.Random(4)
    rows = []
    for source, count in (("b", 900), ("a", 200), ("é", 150), (None, 100), ("Z", 60)):
        rows += [(draw.randrange(10**6), "w " * int(draw.paretovariate(1.2) * 5 % 400), source)
                 for _ in range(count)]
    return rows + [(1, None, "a"), (1, "", "a"), (2, "x y", "b"), (2, "x y", "b")]


def test_sources_reach_their_targets(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string")
    found = mixing.mix_sizes(docs.repartition(5)).toPandas()
    assert len(found) == docs.count() and (found.taken <= 2 * found["size"]).all()
    sizes = {}
    for _, text, source in corpus():
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    expected = targets([sizes[s] for s in names], [3, 1, 2, 3, 1], 1.5, 2)
    by_source = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    for i, name in enumerate(names):
        row = by_source.loc[sizes[name]]
        assert abs(row.target - expected[i]) < 1e-6 * expected[i]
        assert abs(row.taken - row.target) <= 400
    again = mixing.mix_sizes(docs.repartition(3)).toPandas()
    order = ["doc_id", "size", "taken"]
    assert (found[order].sort_values(order).values == again[order].sort_values(order).values).all()


def test_mixed_rows_keep_their_columns(spark):
    rows = [(i, "a b c", "s", i) for i in range(20)] + [(99, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == 30
    assert mixing.mix(docs.limit(0)).count() == mixing.mix_sizes(docs.limit(0)).count() == 0
