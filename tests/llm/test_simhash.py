"""Near-duplicate texts: fingerprints, the index of shared bits, and groups."""

import numpy as np
import pytest

from panelforge.llm import simhash
from panelforge.llm.graph import connected_components


def linked(bits, distance):
    """Smallest index reachable from each fingerprint, by comparing all pairs."""
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= distance
    label = np.arange(len(bits))
    while True:
        low = np.where(near, label[None], len(bits)).min(1)
        if (low == label).all():
            return label
        label = low


@pytest.mark.parametrize("node_rows", [2048, 8])
def test_links_join_what_all_pairs_join(spark, node_rows):
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 40, np.uint64)
    steps = [np.uint64(0)] + [np.uint64(1 << int(i)) for i in random.integers(0, 64, 12)]
    bits = np.unique(np.concatenate([centres ^ a ^ b for a in steps for b in steps]))
    signed = bits.view(np.int64)
    links = simhash.near_links(spark.createDataFrame([(int(b),) for b in signed], "bits long"),
                               node_rows=node_rows)
    rows = links.collect()
    near = np.bitwise_count(np.array([(r.a ^ r.b) & (1 << 64) - 1 for r in rows], np.uint64))
    assert len(rows) and near.max() > 0
    found = {r.node: r.component for r in connected_components(links).collect()}
    label = linked(bits, 2)
    groups = {}
    for b, i in zip(signed.tolist(), label):
        groups.setdefault(i, []).append(b)
    for members in groups.values():
        assert {found.get(b, b) for b in members} == {min(members)}


def test_close_pairs_match_all_pairs():
    random = np.random.default_rng(2)
    bits = random.integers(0, 1 << 10, 300, np.uint64)
    left, right = simhash.close_pairs(bits, 2)
    found = {(min(p), max(p)) for p in zip(left.tolist(), right.tolist())}
    a, b = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits[None]) <= 2, 1))
    assert found == set(zip(a.tolist(), b.tolist()))


def test_odd_texts_and_names(spark):
    rows = [(5, None, "x"), (3, "", "y"), (7, "one two three four", "z"),
            (7, "one  TWO three\nfour", "z"), (None, "one two three four", "w"), (9, "alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {(r.doc_id, r.fingerprint[:4] == "0000", r.component_id)
           for r in simhash.fingerprint_groups(docs).collect()}
    assert {(5, True, 3), (3, True, 3), (9, False, 9)} <= got
    assert {g[2] for g in got if g[0] in (7, None)} == {7}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.fingerprint_groups(docs).count() == 0
    assert simhash.drop_near_copies(docs).count() == 0
