"""Token alignment against a plain token-by-token computation."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from panelforge.llm import alignment
from panelforge.llm.packing import _byte_of_character

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                      for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def ends(tokens):
    found, end = [], 0
    for i, data in tokens:
        found.append((end, end + len(data), i))
        end += len(data)
    return found


def plain(text, first, second):
    """Token counts, links and written groups of a text, or None if it has no tokens."""
    spelled = _byte_of_character()
    a = [(i, bytes(spelled[c] for c in first.id_to_token(i)))
         for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
          second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
    if not text or not {b"".join(x for _, x in tokens) for tokens in (a, b)} == {f" {text}".encode()}:
        return None
    a, b = ends(a), ends(b)
    links = [(i, j) for start, end, i in a for other, stop, j in b if other < end and start < stop]
    groups, last = [], 0
    for cut in sorted({end for _, end, _ in a} & {end for _, end, _ in b}):
        groups.append("|".join(",".join(str(i) for _, end, i in tokens if last < end <= cut) for tokens in (a, b)))
        last = cut
    return len(a), len(b), len(groups), links, ";".join(groups)


def test_alignment_matches_a_plain_computation(spark):
    first, second = tokenizers.Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(PIECES)
    first.encode_special_tokens = True
    draw = random.Random(4)
    parts = ["the", " ", "  ", "\n", "stone", "straße", "日本", "é", "🙂", "1234", "'s", "<|endoftext|>",
             "<s>", "<0x41>", "\x00", "-", "x" * 9]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 50))) for _ in range(150)]
    texts += [None, "", " ", "a▁b", "a" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    aligned, pairs = alignment.align(docs, BYTE_LEVEL, PIECES)
    expected = [plain(text, first, second) for text in texts]
    counts = Counter(pair for found in expected if found for pair in set(found[3]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = {row.doc_id: row for row in aligned.collect()}
    assert len(rows) == len(texts)
    for i, found in enumerate(expected):
        wanted = (i, 0, 0, 0, 0, 0, 0, None, "")
        if found:
            links = found[3]
            wanted = (i, *found[:3], len(links), sum(counts[x] == best[x[0]] for x in links),
                      sum(counts[x] for x in links), found[4], hashlib.sha256(found[4].encode()).hexdigest())
        assert tuple(rows[i]) == wanted, texts[i]
    assert {(row.a, row.b): row.documents for row in pairs.collect()} == counts


def test_pairs_beyond_the_broadcast_limit(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"Unglaublich{i} straßenbahn") for i in range(40)] + [(None, "x")] * 3,
                                 "doc_id long, text string").selectExpr("*", "1 AS a", "2 AS pair")
    joined = sorted(map(str, alignment.align(docs, BYTE_LEVEL, PIECES)[0].collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(str, alignment.align(docs, BYTE_LEVEL, PIECES)[0].collect())) == joined
    assert len(joined) == 43


def test_empty_table(spark):
    aligned, pairs = alignment.align(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES)
    assert aligned.count() == pairs.count() == 0


@pytest.mark.parametrize("text", ["b" * 200_000, " " * 100_000, "a b" * 100_000])
def test_long_texts(spark, text):
    row = alignment.align(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                          BYTE_LEVEL, PIECES)[0].first()
    assert row.n_links >= max(row.n_a, row.n_b) >= row.n_groups > 0
