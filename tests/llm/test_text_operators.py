"""Token counts, quality scores, page languages, personal data and sharding."""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from panelforge.llm import language, personal_data, quality, sharding, token_counts


def test_token_counts_match_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact = tokenizers.Tokenizer(tokenizers.models.Unigram(token_counts.unigram_vocabulary(path), 0, True))
    exact.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    draw = random.Random(1)
    texts = ["".join(draw.choices(["th", "e", " ", "an", "日", "é", "\n", "▁", "zq", "<0x41>", "ing"],
                                  k=draw.randint(0, 40))) for _ in range(400)] + [None, "x" * 500]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in token_counts.count_tokens(docs, path).collect():
        expected = exact.encode(texts[row.doc_id] or "", add_special_tokens=False)
        assert row.n_tokens == len(expected.ids), texts[row.doc_id]


def test_equal_scores_follow_the_tokenizer():
    vocabulary = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("▁a", -2.0)]
    exact = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, 0, False))
    exact.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    counter = token_counts.Counter(vocabulary)
    for n in range(1, 12):
        assert counter.tokens("a" * n) == len(exact.encode("a" * n).ids)


def test_quality_of_unseen_documents(spark):
    draw = random.Random(2)
    words = ["stone", "river", "and", "the", "walks", "over", "light", "of", "green"]

    def text(good):
        chosen = draw.choices(words, k=draw.randint(5, 200))
        return " ".join(chosen) + "." if good else " ".join(w + draw.choice(["$$$", "###"]) for w in chosen)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)] + [(900, None, None), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(docs, docs.filter("doc_id < 600").select("doc_id", "label"))
    scored = docs.withColumn("score", quality.score(docs.text, model)).filter("doc_id >= 600").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.label for r in scored if r.doc_id < 900]) > 0.98
    nothing = quality.fit(docs, docs.limit(0).select("doc_id", "label"))
    assert {r[0] for r in docs.select(quality.score(docs.text, nothing)).collect()} == {0.5}


def test_repetition_counts_wherever_it_stands():
    varied = [b"w%03d" % i for i in range(400)]
    early, late = varied[:200] * 2 + varied, varied + varied[:1] * 400
    assert quality.statistics(b" ".join(varied))[-2] == quality.statistics(b" ".join(early))[-2] == 1
    assert quality.statistics(b" ".join(late))[-2] == (400 + 2) / 800


def test_isotonic_fit_is_the_pooled_one():
    centre, level = quality.isotonic(np.arange(5.0), np.ones(5), np.array([0.0, 3.0, 1.0, 2.0, 4.0]))
    assert centre.tolist() == [0, 2, 4] and level.tolist() == [0, 2, 4]


def test_page_languages(spark):
    english, german = "the cat and the dog of this house ", "der Hund und die Katze sind nicht hier "
    docs = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), ("?", None)],
                                 "text string, lang string")
    page = '<html lang="{}"><script>der und die</script><p>{}</p></html>'
    pages = [(i, f"http://a.example.de/{i}", page.format("de", german)) for i in range(20)]
    pages += [(20 + i, f"http://b.example.com/{i}", page.format("en", english)) for i in range(20)]
    pages += [(50, "http://a.example.de/x", page.format("en", german * 3)), (51, "http://a.example.de/y", None),
              (52, None, page.format("xx", english)), (53, "http://b.example.com/z", "")]
    found = {r.page_id: r.language for r in language.identify(spark.createDataFrame(
        pages, "page_id long, url string, html string"), docs).collect()}
    assert all(found[i] == ("de" if i < 20 else "en") for i in range(40))
    assert (found[50], found[51], found[52], found[53]) == ("de", "de", "en", "en")
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert language.identify(empty, docs).count() == 0
    assert language.identify(empty, docs.limit(0)).count() == 0


def test_visible_text_matches_one_pattern():
    """The pattern states the rule, but takes very long for pages with many unclosed comments."""
    rule = re.compile(r"<!--.*?-->|<(script|style|nav|template)\b.*?</\1\s*>|<[^<>]*>", re.S | re.I)
    draw = random.Random(4)
    parts = ["<!--", "-->", "<script>", "</SCRIPT >", "<nav x>", "</nav>", "<navy>", "<", ">", "a", "b\n", "<p>"]
    for _ in range(3000):
        page = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert language.visible_text(page) == rule.sub(" ", page), page


def test_languages_of_very_long_pages(spark):
    docs = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de")]
                                 + [(f"{i} " * 50, f"x{i}") for i in range(250)], "text string, lang string")
    parts = ["<!--", "<script>", "<html ", "<nav></script", "der und "]
    pages = spark.createDataFrame([*enumerate(parts)], "page_id long, part string").select(
        "page_id", F.lit("http://a.de").alias("url"),
        F.expr("concat('der Hund und ', repeat(part, 10000000 div length(part)))").alias("html"))
    started = time.monotonic()
    assert language.identify(pages, docs).count() == len(parts)
    assert time.monotonic() - started < 120


def test_language_evidence_matches_a_plain_computation(spark):
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("the dog", "en"), (None, "de")]
    languages, model = language.text_model(spark.createDataFrame(texts, "text string, lang string"))
    assert languages == ["de", "en"]
    pages = ["<p>the Hund</p>", "und und und", "", None]
    found = [row[0] for row in spark.createDataFrame([(page,) for page in pages], "html string").select(
        language._text_evidence(F.col("html"), model)).collect()]
    counts = {lang: Counter() for lang in languages}
    for text, lang in texts:
        counts[lang].update(language.sequences((text or "").encode()).tolist())
    for page, evidence in zip(pages, found):
        text = re.sub("<[^<>]*>", " ", page or "").encode()
        expected = [sum(math.log((counts[lang][x] + 0.5) / (counts[lang].total() + 0.5 * 2 ** 15))
                        for x in language.sequences(text).tolist()) / 4 for lang in languages]
        assert np.allclose(evidence, np.array(expected) - max(expected), atol=1e-4)


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plausible(kind, text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_personal_data_matches_the_plain_patterns(spark):
    """All addresses and numbers are made up for the test."""
    draw = random.Random(3)
    parts = ["a", "b@", "@", "x.y", ".", "1", "23", "255.", "256.", " ", "-", "+", "(", "é", "🙂", "_",
             "4111 1111 1111 1111", "+1 (017) 555-7713", "q@w.e_r@t.y", "10.0.0.1", "%", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(800)]
    texts += [None, "a" * 200_000, "1" * 100_000, "a@b.c " * 2000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        text = texts[row.doc_id] or ""
        found = [(s.start, s.end, s.kind) for s in row.spans if s.kind in PLAIN]
        assert all(text[s.start:s.end] == s.text for s in row.spans)
        if len(text) < 100_000:
            assert sorted(found) == sorted(
                (m.start(), m.end(), kind) for kind, pattern in PLAIN.items()
                for m in re.finditer(pattern, text) if plausible(kind, m[0]))


def test_checksums_and_context(spark):
    """The account and insurance numbers are published examples or made up."""
    text = "Pay GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32. SSN 123-45-6789." \
        + " " * 60 + "Part 123-45-6788"
    spans = personal_data.find_personal_data(spark.createDataFrame(
        [(1, text)], "doc_id long, text string")).first().spans
    assert [(s.kind, s.text) for s in spans if s.kind in ("iban", "ssn")] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]


def test_accounts_before_other_words(spark):
    """The accounts are published examples; what stands around them is made up."""
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947",
                "FR1420041010050500013M02606", "MT84MALT011000012345MTLCAST001S"]
    around = ["{} BIC COBADEFFXXX", "{} Please pay", "{} 2500 EUR", "{} A", "BA12 {}", "{}", "{}X", "É {} {}"]
    texts = [form.replace("{}", account) for account in accounts for form in around]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        account, form = accounts[row.doc_id // len(around)], around[row.doc_id % len(around)]
        found = [s for s in row.spans if s.kind == "iban"]
        assert [s.text for s in found] == [account] * (form.count("{}") if form != "{}X" else 0), texts[row.doc_id]
        assert all(texts[row.doc_id][s.start:s.end] == account for s in found)


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 10_007)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 10_007)
    kept = [a == b for a, b in zip(table, fewer) if a != 9]
    assert np.mean(kept) > 0.9
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10_000)


def test_shards_hold_all_rows(spark, tmp_path):
    rows = [(i % 500, f"t{i}", "own") for i in range(1000)] + [(None, f"n{i}", "own") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.assign_shards(docs, ["a", "b", "c"], 101).toPandas()
    assert len(placed) == 1300 and (placed.dropna().groupby("doc_id").shard.nunique() == 1).all()
    assert placed[placed.doc_id.isna()].shard.nunique() == 3
    sharding.write_shards(docs, f"{tmp_path}/out", ["a", "b", "c"], 101)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.count() == 1300 and {r.shard for r in back.select("shard").distinct().collect()} == {*"abc"}
