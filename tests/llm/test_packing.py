"""Packing: every token lies in exactly one piece, and sequences are full."""

import os
import random
import zlib

import numpy as np
import pytest
import tokenizers

from panelforge.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_matches_the_tokenizer(path):
    exact, encode = tokenizers.Tokenizer.from_file(path), packing.encoder(path)
    for text in ["", " ", "It's 12 o'clock.\n\n  Déjà vu 日本 🙂", "<|endoftext|>x", "a" * 9000,
                 "x" + " " * 5000 + "y", "\t\n \r"]:
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packer_keeps_a_bounded_number_of_windows():
    draw, packer, windows = random.Random(1), packing.Packer(window=16, most_open=3), []
    documents = [np.arange(draw.randint(1, 50)) for _ in range(500)]
    for i, ids in enumerate(documents):
        windows += packer.place(i, ids)
        assert len(packer.open) <= 3
    more, last = packer.close()
    for window in windows + more:
        assert sum(len(ids) for _, _, ids in window) == 16
    pieces = sorted((i, start, ids.tolist()) for w in [*windows, *more, last] for i, start, ids in w)
    for i, ids in enumerate(documents):
        own = [piece for piece in pieces if piece[0] == i]
        assert sum((piece[2] for piece in own), []) == ids.tolist()
        assert all(start == piece[0] for _, start, piece in own if piece)


def test_round_trip(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_AT_ONCE", 2)
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["alpha", "beta", "é", "12"], k=draw.randint(0, 90)))
             for _ in range(60)] + [None, "", "long " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, rest string").repartition(7)
    rows = packing.pack(docs, path, window=64).toPandas()
    encode = packing.encoder(path)
    for i, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([*own["ids"]])
        assert ids.tolist() == [*encode(texts[i] or "").tolist(), packing.END_OF_TEXT]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (own["doc_tokens"] == len(ids)).all()
    assert rows["doc_id"].nunique() == len(texts)
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows.itertuples())
    sizes = []
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        sizes.append(own["length"].sum())
    short = [size for size in sizes if size != 64]
    assert all(size & (size - 1) == 0 for size in short) and len(short) == len(set(short))


def test_empty_table(spark, path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
