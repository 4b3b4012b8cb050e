"""Exact duplicates by chunk recipes."""

import hashlib
import random
import re

import pytest

from panelforge.llm import exact


def test_normalised_text():
    for text in ["", " ", "a", " a  b\t\n", "\n\na", "a\x0b\x0cb ", "é  x"]:
        assert exact.normalised(text.encode()).decode() == re.sub(r"[\x20\x09-\x0D]+", " ", text)


def test_chunks_join_to_the_text_and_follow_its_content():
    text = random.Random(1).randbytes(200_000)
    parts = exact.chunks(text)
    assert b"".join(parts) == text and max(map(len, parts)) <= exact.LONGEST
    moved = exact.chunks(b"some words before" * 9 + text)
    assert len(set(parts) & set(moved)) > 0.9 * len(parts)
    assert exact.chunks(b"") == [] and len(exact.chunks(b"x" * 100_000)) == 7


def test_cut_points_do_not_depend_on_slices(monkeypatch):
    text = random.Random(2).randbytes(50_000)
    whole = exact.cut_points(text)
    monkeypatch.setattr(exact, "BYTES_AT_ONCE", 1000)
    assert exact.cut_points(text) == whole


@pytest.mark.parametrize("id_bytes", [1, 16])
def test_groups_match_the_texts(spark, id_bytes):
    """Identifiers of one byte collide, so they have to be found out and made longer."""
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab \n", k=draw.randint(0, 6))) for _ in range(300)]
    texts += [None, "", "x y" * 5000, "x  y" * 5000, "x y" * 5000 + "z"]
    rows = [(draw.choice([None, i, i // 2]), text, "a", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, parts string, row_no long")
    text_of = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text_of(text), []).append(doc_id)
    sums = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    found = exact.exact_copies(docs, id_bytes).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = sums[row.text_sha256]
        known = [i for i in ids if i is not None]
        assert row.group_size == len(ids) and row.keep_id == min(known, default=None)
    assert sum(row.kept for row in found) == len(groups)
    kept = exact.drop_exact_copies(docs, id_bytes)
    assert kept.columns == docs.columns
    assert sorted(text_of(row.text) for row in kept.collect()) == sorted(groups)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact.exact_copies(docs).count() == exact.drop_exact_copies(docs).count() == 0
