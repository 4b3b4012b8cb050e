"""Toxicity scores of texts from labelled examples.

A text's features are the character sequences it contains, each scaled by how much more often toxic
texts contain it than others do (the logarithm of that ratio, as in naive Bayes). A logistic
regression over the scaled features gives the score. Presence counts, not frequency, so that a few
toxic words in a long text weigh as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

LENGTHS = (3, 5, 7)  # characters of a sequence; the longest tell whole words apart
FIT_ROWS = 20_000  # labelled rows of each class that the model learns from, at most
VOCABULARY = 1 << 14
LEAST_TEXTS = 5  # texts that must contain a sequence before it counts
SLOT_BITS, SPREAD = 20, np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 20
PENALTY, STEPS, MEMORY = 0.1, 60, 8


def sequences(text: str) -> Iterator[np.ndarray]:
    """Numbers of all character sequences of a text in lower case, a slice of it at a time."""
    text = f" {text.lower()} "
    for start in range(0, len(text), SLICE):
        part = text[start:start + SLICE + max(LENGTHS) - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, np.uint32).astype(np.uint64)
        number = codes
        for length in range(2, max(LENGTHS) + 1):
            if len(codes) < length:
                break
            number = (number[:-1] + np.uint64(length)) * SPREAD + codes[length - 1:]
            if length in LENGTHS:
                yield number


def slot(numbers: np.ndarray) -> np.ndarray:
    return (numbers * SPREAD) >> np.uint64(64 - SLOT_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Character sequences, no two in one slot, with their log ratios and weights."""

    known: np.ndarray
    ratio: np.ndarray
    weight: np.ndarray
    constant: float

    def reader(self):
        """Function from a text to the places in ``known`` of the sequences it contains."""
        table = np.full(1 << SLOT_BITS, len(self.known), np.int32)
        table[slot(self.known)] = np.arange(len(self.known))
        known = np.append(self.known, np.uint64(0))

        def read(text: str) -> np.ndarray:
            seen = np.zeros(len(known), bool)
            for numbers in sequences(text):
                at = table[slot(numbers)]
                seen[at[known[at] == numbers]] = True
            return np.flatnonzero(seen[:-1])

        return read


def _logistic(value: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-value))


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label contain a sequence."""
    held: dict[int, list[np.ndarray]] = {0: [], 1: []}

    def counted() -> Iterator[pa.RecordBatch]:
        for label, found in held.items():
            if found:
                number, texts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"number": number.view(np.int64), "label": np.full(len(number), label),
                                       "texts": texts})
                found.clear()

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            found = [*sequences(text.as_py() or "")]
            held[label].append(np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64))
            if sum(map(len, held[label])) > SLICE * 8:
                yield from counted()
    yield from counted()


def _minimum(slope, size: int) -> np.ndarray:
    """Where a convex function is least; ``slope`` gives its value and gradient. Each step goes along
    the gradient, bent by what the last few steps showed of the function's curvature."""
    at = np.zeros(size)
    value, gradient = slope(at)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        direction, used = -gradient, []
        for moved, turned in reversed(moves):
            share = moved @ direction / (moved @ turned)
            direction = direction - share * turned
            used.append(share)
        if moves:
            moved, turned = moves[-1]
            direction = direction * (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(moves, reversed(used)):
            direction = direction + (share - turned @ direction / (moved @ turned)) * moved
        length = 1.0 if moves else 1 / max(1.0, float(np.abs(gradient).sum()))
        while True:
            new = at + length * direction
            new_value, new_gradient = slope(new)
            if new_value <= value + 1e-4 * length * (gradient @ direction) or length < 1e-8:
                break
            length /= 4
        moved, turned = new - at, new_gradient - gradient
        gained = value - new_value
        at, value, gradient = new, new_value, new_gradient
        if gained <= 1e-3 * abs(value):
            break
        if moved @ turned > 0:
            moves = [*moves, (moved, turned)][-MEMORY:]
    return at


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model of ``labels`` (``doc_id``, ``label`` 0 or 1) from the texts of ``docs``.

    Learns from all labelled rows up to about ``FIT_ROWS`` of each label, and beyond that from a
    share of them chosen by id; the rows of a label keep their joint weight. Rows without a label
    are left out, null texts count as empty, and repeated rows count each time. If only one label
    occurs, every score is that label; without any labelled row, every score is 0.5."""
    labels = labels.filter("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    total = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    share = [min(1.0, FIT_ROWS / total.get(label, 1)) for label in (0, 1)]
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = materialize(labels.filter(
        drawn < F.when(F.col("label") == 1, share[1]).otherwise(share[0])), "chosen-labels")
    if chosen.count() <= 4 * FIT_ROWS:  # else an id repeats very often
        chosen = F.broadcast(chosen)
    sample = materialize(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"),
                         "labelled-texts")
    used = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(used) < 2:
        empty = np.empty(0)
        constant = {(): 0.0, (0,): -np.inf, (1,): np.inf}[tuple(used)]
        return ToxicityModel(empty.astype(np.uint64), empty, empty, constant)
    # How likely a text of each label is to contain the sequence, with one more text of either kind.
    toxic, clean = ((F.sum(F.when(F.col("label") == label, F.col("texts")).otherwise(0)) + 1)
                    / (used[label] + 2) for label in (1, 0))
    found = (sample.mapInArrow(_count_texts, "number long, label long, texts long")
             .groupBy("number").agg(F.sum("texts").alias("texts"), toxic.alias("toxic"), clean.alias("clean"))
             .filter(F.col("texts") >= LEAST_TEXTS)
             .select("number", F.log(F.col("toxic") / F.col("clean")).alias("ratio"),
                     (F.pow(F.col("toxic") - F.col("clean"), 2) / (F.col("toxic") + F.col("clean"))).alias("tells"))
             .orderBy(F.desc("tells"), "number").limit(VOCABULARY).toPandas())
    known, ratio = found["number"].to_numpy(np.int64).view(np.uint64), found["ratio"].to_numpy(float)
    _, first = np.unique(slot(known), return_index=True)
    model = ToxicityModel(known[first], ratio[first], np.zeros(len(first)), 0.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.reader()
        for batch in batches:
            yield pa.record_batch({
                "has": pa.array([places(x.as_py() or "") for x in batch.column(0)], pa.list_(pa.int32())),
                "label": batch.column(1)})

    stored = materialize(sample.mapInArrow(read, "has array<int>, label int"), "features")
    weight = np.array([total[label] / used[label] for label in (0, 1)])
    weight /= sum(total.values())

    def slope(at: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean loss of the labelled rows with its gradient; every partition adds up its own."""
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scaled, sums, loss = at[:-1] * model.ratio, np.zeros(len(at)), 0.0
            for batch in batches:
                label, has = batch.column(1).to_numpy(), batch.column(0)
                row = np.repeat(np.arange(len(has)), np.diff(has.offsets.to_numpy()))
                has = has.flatten().to_numpy()
                value = np.bincount(row, scaled[has], len(label)) + at[-1]
                loss += weight[label] @ np.logaddexp(0, np.where(label == 1, -value, value))
                error = weight[label] * (_logistic(value) - label)
                sums[:-1] += np.bincount(has, error[row], len(scaled)) * model.ratio
                sums[-1] += error.sum()
            yield pa.record_batch({"sums": pa.array([np.append(sums, loss)], pa.list_(pa.float64()))})

        parts = stored.coalesce(8).mapInArrow(summed, "sums array<double>").collect()
        sums = np.sum([part.sums for part in parts], axis=0)
        penalty = PENALTY / sum(used.values()) * np.append(at[:-1], 0.0)
        return float(sums[-1] + penalty @ at / 2), sums[:-1] + penalty

    at = _minimum(slope, len(first) + 1)
    return ToxicityModel(model.known, model.ratio, at[:-1], float(at[-1]))


def score(text: Column, model: ToxicityModel) -> Column:
    """Column of scores from 0 to 1 that texts are toxic; null texts count as empty."""
    weight = model.weight * model.ratio

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        read = model.reader()
        return pa.array(_logistic(np.array([weight[read(x.as_py() or "")].sum() for x in texts], float)
                                  + model.constant))

    return scores(text)
