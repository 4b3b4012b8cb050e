"""Language of web pages from several kinds of evidence.

For each language, the probability of a page is the product of four parts: how likely its text is
under the language's character sequences, how often pages of that language declare the markup
language that this one declares, how often they have its address suffix, and how common the
language is on its host. The last three are learnt from all pages' texts by grouped sums. A host
with few pages leans on its domain, and a domain on the whole table.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

BUCKET_BITS, GRAM = 15, 4
TEXT_POWER = 0.25  # overlapping sequences of 4 bytes tell the same thing 4 times
HOST_PAGES, SMOOTHING = 5.0, 0.5
TAG = re.compile("<[^<>]*>")
HIDDEN = re.compile(r"<(!--|(?:script|style|nav|template)\b)", re.I)


def sequences(text: bytes) -> np.ndarray:
    """Hash bucket of every sequence of ``GRAM`` bytes, ASCII letters lower-cased."""
    data = np.frombuffer(b" " + text.lower() + b"   ", np.uint8).astype(np.uint32)
    joined = sum(data[i:len(data) - GRAM + 1 + i] << np.uint32(8 * i) for i in range(GRAM))
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``text``, ``lang``) in order, and the log probability of every bucket
    in each. All rows with a language count; the model takes 128 KB for each language."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                sums = total.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                found = sequences(text.as_py() or b"")
                if len(found) < len(sums):
                    np.add.at(sums, found, 1)
                else:
                    sums += np.bincount(found, minlength=len(sums))
        for lang, sums in total.items():
            at = np.flatnonzero(sums)
            yield pa.record_batch({"lang": [lang] * len(at), "bucket": at, "count": sums[at]})

    known = docs.filter("lang IS NOT NULL").select("lang", "text")
    languages = sorted(row.lang for row in known.select("lang").distinct().collect())
    sums = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    found = known.mapInArrow(counted, "lang string, bucket long, count long").groupBy(
        "lang", "bucket").agg(F.sum("count").alias("count")).toPandas()
    sums[np.searchsorted(languages, found["lang"]), found["bucket"].astype(int)] += found["count"]
    return languages, np.log(sums / sums.sum(1, keepdims=True)).astype(np.float32)


@cache
def _end_of(kind: str) -> re.Pattern:
    return re.compile("-->" if kind == "!--" else rf"</{kind}\s*>", re.I)


def visible_text(page: str) -> str:
    """Text of an HTML page without markup, comments, scripts and navigation. What is opened and never
    closed hides nothing but its tag. Takes time in proportion to the page's length."""
    shown, start, at, endless = [], 0, 0, set()
    while found := HIDDEN.search(page, at):
        kind, at = found[1].lower(), found.end()
        end = None if kind in endless else _end_of(kind).search(page, at)
        if end:
            shown.append(page[start:found.start()])
            start = at = end.end()
        else:  # the rest of the page has no such end for others either
            endless.add(kind)
    return html.unescape(" ".join(TAG.sub(" ", part) for part in [*shown, page[start:]]))


def _text_evidence(page: Column, model: np.ndarray) -> Column:
    """Log probability of the page's text in each language, up to a constant."""
    def of_text(text: str) -> np.ndarray:
        buckets, times = np.unique(sequences(text.encode()), return_counts=True)
        return TEXT_POWER * np.array([chance[buckets] @ times.astype(float) for chance in model])

    @F.arrow_udf("array<double>")
    def evidence(pages: pa.Array) -> pa.Array:
        found = [of_text(visible_text(x.as_py() or "")) for x in pages]
        return pa.array([x - x.max() for x in found], pa.list_(pa.float64()))

    return evidence(page)


def host_of(url: Column) -> Column:
    """Lower-case host of an address, without a port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")),
                                    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _sums(languages: list[str], numbers: str = "share") -> Column:
    return F.array(*(F.sum(F.col(numbers)[i]) for i in range(len(languages)))).alias("sums")


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``language`` and ``probability`` of every row of ``pages`` (``page_id``,
    ``url``, ``html``), among the languages that ``docs`` (``text``, ``lang``) has texts of.

    A null address, page or declaration is evidence like any other value: it counts as often as it
    goes with each language. Of equally likely languages, the first in alphabetical order is given.
    Repeated rows are pages of their own. If ``docs`` has no language, both results are null."""
    languages, model = text_model(docs)
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")),
                                        r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))

    @F.arrow_udf("array<double>")
    def shares(evidence: pa.Array) -> pa.Array:
        odds = np.exp(np.stack(evidence.to_numpy(zero_copy_only=False)))
        return pa.array([*(odds / odds.sum(1, keepdims=True))], pa.list_(pa.float64()))

    rows = materialize(
        pages.select("page_id", host_of(F.col("url")).alias("host"),
                     F.when(declared.isin(languages), declared).when(declared == "", "")
                     .otherwise("other").alias("declared"),
                     _text_evidence(F.col("html"), model).alias("evidence"))
        .withColumn("share", shares("evidence")), "pages")
    by_host = materialize(
        rows.groupBy("host").agg(_sums(languages))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("domain", F.substring_index("host", ".", -2)), "hosts")

    def summed(name: str) -> DataFrame:
        return by_host.groupBy(name).agg(_sums(languages, "sums").alias(f"{name}_sums"))

    hosts = materialize(by_host.join(summed("domain"), "domain").join(summed("suffix"), "suffix")
                        .select("host", "sums", "domain_sums", "suffix_sums"), "host-priors")
    everything = np.array(by_host.agg(_sums(languages, "sums")).first()[0] or [0.0] * len(languages))
    declarations = {row.declared: np.array(row.sums) for row in
                    rows.groupBy("declared").agg(_sums(languages)).collect()}
    result = "language string, probability double"

    @F.arrow_udf(result)
    def fused(declared: pa.Array, evidence: pa.Array, share: pa.Array, host: pa.Array,
              domain: pa.Array, suffix: pa.Array) -> pa.Array:
        evidence, own, host, domain, suffix = (
            np.stack(x.to_numpy(zero_copy_only=False)) for x in (evidence, share, host, domain, suffix))
        said = np.stack([declarations[x] for x in declared.to_pylist()])

        def smoothed(sums: np.ndarray, prior: np.ndarray) -> np.ndarray:
            sums = np.maximum(sums - own, 0)  # a page is no evidence for itself
            return (sums + HOST_PAGES * prior) / (sums.sum(1, keepdims=True) + HOST_PAGES)

        overall = (everything + SMOOTHING) / (everything + SMOOTHING).sum()
        prior = smoothed(host, smoothed(domain, overall))
        likely = [(np.maximum(sums - own, 0) + SMOOTHING) / (everything + SMOOTHING * len(declarations))
                  for sums in (said, suffix)]
        total = evidence + np.log(prior) + sum(map(np.log, likely))
        odds = np.exp(total - total.max(1, keepdims=True))
        best = odds.argmax(1)
        return pa.StructArray.from_arrays(
            [pa.array([languages[i] for i in best]), pa.array(1 / odds.sum(1))],
            ["language", "probability"])

    return rows.join(hosts, "host").select("page_id", fused(
        "declared", "evidence", "share", "sums", "domain_sums", "suffix_sums").alias("found")
    ).select("page_id", "found.*")
