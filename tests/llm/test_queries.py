"""The corpus jobs over a folder of tables, and the pipeline that chains them, against plain computations."""

import hashlib
import random
import re
import zlib

import pytest
import xxhash

import corpus_pipeline
from panelforge.llm import queries, sharding

WORDS = ["stone", "river", "and", "the", "walks", "over", "light", "of", "green", "Été", "日本"]
SPACE = re.compile("[\x20\x09-\x0d]+")


def rows():
    """Made-up documents: two thirds read well, the others are junk; some are copies, empty or null."""
    draw = random.Random(7)
    for i in range(240):
        words = draw.choices(WORDS, k=draw.choice([1, 2, 40, 300]))
        yield i, " ".join(words if i % 3 else [w + draw.choice(["$$$", "###"]) for w in words]), int(i % 3 > 0)
    long = " ".join(draw.choices(WORDS, k=400))
    yield from [(500, long, 1), (501, long.replace(" ", "\n\t", 9), 1), (502, long + " stone", 1), (503, None, None),
                (504, "", None), (505, " \n", None), (506, "Write a.b@c.de or 10.0.0.1, 4111 1111 1111 1111", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, "en", "ab"[i % 2], len(text or ""), label) for i, text, label in rows()],
                                 "doc_id long, text string, lang string, source string, n_chars long, label int")
    docs.drop("label").repartition(3).write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "label AS quality", "1 - label AS toxic").where("label IS NOT NULL").write.parquet(
        f"{path}/labels.parquet")
    return path


def plain_fingerprint(text):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies(spark, folder):
    found = {r.doc_id: r for r in queries.near_copies(spark, folder).collect()}
    bits = {i: plain_fingerprint(text) for i, text, _ in rows()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == bits
    group = {i: i for i in bits}
    changed = True
    while changed:
        new = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2) for i in bits}
        changed, group = new != group, new
    assert {i: r.component_id for i, r in found.items()} == group


def test_exact_copies(spark, folder):
    texts = {i: SPACE.sub(" ", text or "") for i, text, _ in rows()}
    for r in queries.exact_copies(spark, folder).collect():
        same = [i for i, text in texts.items() if text == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("job, parts, rest, limit", [
    (queries.quality_scores, 5, 0, 0.3), (queries.toxicity_scores, 3, 1, 0.7)])
def test_scores(spark, folder, job, parts, rest, limit):
    found = job(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _, _ in rows())
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= limit)


def test_personal_data(spark, folder):
    row = queries.personal_data_spans(spark, folder).where("doc_id = 506").first()
    spans = "email:6:14,ip:18:26,card:28:47"
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.spans) == (1, 1, 1, 0, spans)
    assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    long = {i: label for i, text, label in rows() if len(text or "") > 150}
    assert all(long[i] for i in kept & {*long}), "junk stays out"
    assert len(kept & {500, 501, 502}) == 1, "one of the copies stays"
    assert {i for i, label in long.items() if label} - kept <= {500, 501, 502}, "clean documents stay"
    for number in {r.sequence_id for r in packed}:
        pieces = sorted((r.offset, r.length) for r in packed if r.sequence_id == number)
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    assert all(len(r.ids) == r.length for r in packed)


def test_pipeline_without_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_shards_take_turns():
    names, size = ["a", "b", "c"], 31
    wishes = []
    for name in names:
        start, skip = (xxhash.xxh64_intdigest(name, seed) for seed in (1, 2))
        wishes.append([(start + i * (skip % (size - 1) + 1)) % size for i in range(size)])
    owner = {}
    while len(owner) < size:
        for shard, wish in enumerate(wishes):
            if len(owner) < size:
                owner[next(slot for slot in wish if slot not in owner)] = shard
    assert sharding.lookup_table(names, size) == [owner[slot] for slot in range(size)]
