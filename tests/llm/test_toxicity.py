"""Toxicity scores on texts that the model hasn't seen. All words are invented for the tests."""

import random

import numpy as np

from panelforge.llm import toxicity

PLAIN = ["stone", "river", "and", "the", "walks", "over", "light", "of", "green", "été", "日本"]


def rows_of(count, seed):
    """Texts of which every third has one made-up insult, with an ending of its own."""
    draw = random.Random(seed)
    for i in range(count):
        words = draw.choices(PLAIN, k=draw.choice([5, 50, 500]))
        if i % 3 == 0:
            words[draw.randrange(len(words))] = draw.choice(["grumpf", "Snarkl"]) + draw.choice("abcdefgh")
        yield i, " ".join(words), int(i % 3 == 0)


def test_unseen_texts(spark):
    rows = [*rows_of(900, 1), (900, None, None), (901, "", 0), (902, "the river " * 200_000 + "grumpfz", 1),
            (903, "the river " * 200_000, 0), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.filter("doc_id < 600").select("doc_id", "label")
    model = toxicity.fit(docs.withColumn("number", docs.doc_id), labels)
    scored = docs.filter("doc_id >= 600").withColumn("score", toxicity.score(docs.text, model)).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert all((row.score >= 0.7) == (row.label == 1) for row in scored)


def test_more_labels_than_the_model_reads(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIT_ROWS", 150)
    docs = spark.createDataFrame([*rows_of(1500, 2)], "doc_id long, text string, label int")
    model = toxicity.fit(docs, docs.select("doc_id", "label").filter("doc_id < 1200"))
    scored = docs.filter("doc_id >= 1200").withColumn("score", toxicity.score(docs.text, model)).collect()
    assert np.mean([(row.score >= 0.7) == row.label for row in scored]) > 0.97


def test_too_few_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, expected in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0), (3, 1)], 0.0), ([(2, None)], 0.5)):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert {row[0] for row in docs.select(toxicity.score(docs.text, model)).collect()} == {expected}


def test_sequences_are_the_same_in_slices(monkeypatch):
    text = "".join(random.Random(3).choices("ab cé🙂", k=400))
    whole = {n for part in toxicity.sequences(text) for n in part.tolist()}
    monkeypatch.setattr(toxicity, "SLICE", 37)
    assert whole == {n for part in toxicity.sequences(text) for n in part.tolist()}
    assert len(whole) == len({f" {text} "[i:i + n] for n in toxicity.LENGTHS for i in range(403 - n)})
