"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from ..sources.tables import read_table
from . import (alignment, exact, language, mixing, packing, personal_data, quality, sharding, simhash,
               token_counts as token_count, toxicity, vector_forest, whitening)

QUALITY_LIMIT = 0.3
TOXIC_LIMIT = 0.7
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@job
def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash."""
    return simhash.fingerprint_groups(read_table(spark, folder, "documents"))


@job
def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)


@job
def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the documents, and which of them stay."""
    return exact.exact_copies(read_table(spark, folder, "documents"))


@job
def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Token sequences of 2048 that hold all documents, one row per piece."""
    return packing.pack(read_table(spark, folder, "documents"),
                        tokenizer_file("byte_bpe_50k.json"), keep_ids=False).drop("ids")


@job
def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted by source takes of every document."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"))


@job
def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document by a unigram vocabulary."""
    return token_count.count_tokens(read_table(spark, folder, "documents"),
                                    tokenizer_file("piece_bpe_32k.model"))


@job
def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.fit(docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_LIMIT).cast("int"))


@job
def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the basic kinds' spans, and
    all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    basic = ("email", "ip", "card", "phone")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(written(of(*basic)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


@job
def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vector_forest.near_vectors(read_table(spark, folder, "embeddings"))


@job
def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page."""
    return language.identify(read_table(spark, folder, "pages"),
                             read_table(spark, folder, "documents"))


@job
def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened coordinates, one row per component.

    ``deviation`` is the vector's squared distance from the mean in units of 1 / n, an exact whole
    number; a table so large that it doesn't fit into 64 bits fails."""
    rows = whitening.grid_rows(read_table(spark, folder, "embeddings").select("vec_id", "embedding"),
                               "embedding")
    model = whitening.fit(rows)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    sums = F.array(*(F.lit(x).cast("long") for x in model.sums))
    n = F.lit(model.n).cast("long")
    deviation = F.aggregate(F.zip_with("x", sums, lambda x, total: n * x - total),
                            F.lit(0).cast("long"), lambda total, x: total + x * x)
    shares = F.array(*(F.lit(float(x / model.trace)) for x in model.values))
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode(model.apply(F.col("x"))))
            .select("vec_id", (F.col("pos") + 1).alias("component"), n.alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(shares, "pos").alias("explained"),
                    F.lit(model.error).alias("identity_error")))


@job
def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_LIMIT).cast("int"))


@job
def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    aligned, _ = alignment.align(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                 tokenizer_file("piece_bpe_32k.model"), keep_groups=False)
    return aligned.drop("groups")
