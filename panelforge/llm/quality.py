"""Quality scores of texts from labelled examples.

A text becomes a few statistics of its characters, words and lines. Random Fourier features turn a
Gaussian kernel over them into a linear model, whose ridge solution needs only sums over the rows:
each partition adds up its own normal equations. Isotonic regression on labelled rows that the
model hasn't seen turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

CLASSES = {  # characters whose shares of the text are counted
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789", "space": b" \t", "line": b"\n\r", "stop": b".,;:'\"()-",
    "loud": b"!?", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~"}
MEMBERS = np.array([[byte in members for members in CLASSES.values()] for byte in range(256)], float)
STATISTICS = len(CLASSES) + 7
FOURIER, SPREAD, RIDGE, SEED = 256, 0.15, 1e-3, 11
BINS = 2000
WINDOW = 200  # words among which repeated ones are counted, so that long texts compare with short ones


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a text's make-up, whatever its language; an empty text has zeros."""
    if not text:
        return [0.0] * STATISTICS
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ MEMBERS / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    fresh = sum(len({*words[i:i + WINDOW]}) for i in range(0, len(words), WINDOW))
    return [*np.sqrt(shares).tolist(), float(np.log1p(len(text))), (len(text) - len(words)) / n / 8,
            len({*words}) / n, len({*lines}) / len(lines), float(np.log1p(len(text) / len(lines))),
            fresh / n, float(np.log1p(max(map(len, words), default=0)))]


def _statistics(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x.as_py() or b"") for x in texts.cast(pa.binary())],
                        pa.list_(pa.float64()))

    return described(text)


@dataclass(frozen=True)
class QualityModel:
    """Scales of the statistics, weights of the Fourier features, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, with a constant; always the same directions."""
        random = np.random.default_rng(SEED)
        turns = random.normal(0, SPREAD, (STATISTICS, FOURIER))
        phase = random.uniform(0, 2 * np.pi, FOURIER)
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ turns + phase) * np.sqrt(2 / FOURIER)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def value(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.value(rows), self.raw, self.calibrated)


def isotonic(values: np.ndarray, counts: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, ...]:
    """Non-decreasing fit to means at ascending values: the blocks' centres and levels."""
    blocks: list[list[float]] = []
    for value, count, mean in zip(values, counts, means):
        blocks.append([value * count, count, mean * count])
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][1] >= blocks[-1][2] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    centre, count, total = np.array(blocks).T
    return centre / count, total / count


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Model of ``labels`` (``doc_id``, ``label`` 0 or 1) from the texts of ``docs``.

    All labelled rows are used: three quarters of them, chosen by text, for the weights and the
    others for the calibration. Rows without a label are left out. Without any labelled row, every
    score is 0.5."""
    rows = materialize(
        docs.select("doc_id", _statistics(F.col("text")).alias("x"),
                    (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("check"))
        .join(labels.filter("label IS NOT NULL").select("doc_id", "label"), "doc_id")
        .select("x", "check", F.col("label").cast("double").alias("label")), "labelled")
    parts = [F.col("x")[i] for i in range(STATISTICS)]
    found = np.array(rows.agg(*map(F.avg, parts), *map(F.stddev_pop, parts)).first(), float)
    if np.isnan(found).any():
        flat = np.zeros(STATISTICS)
        return QualityModel(flat, flat + 1, np.zeros(FOURIER + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.split(found, 2)
    model = QualityModel(mean, np.maximum(scale, 1e-6), np.zeros(0), np.zeros(0), np.zeros(0))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER + 1, FOURIER + 2))
        for batch in filter(len, batches):
            x = model.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.record_batch({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    sums = (rows.filter("NOT check").select("x", "label").mapInArrow(equations, "sums array<double>")
            .select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum")))
    flat = np.zeros((FOURIER + 1) * (FOURIER + 2))
    for at, value in sums.toPandas().itertuples(index=False):
        flat[at] = value
    gram, target = np.split(flat.reshape(FOURIER + 1, -1), [FOURIER + 1], axis=1)
    ridge = RIDGE * max(1.0, gram[-1, -1]) * np.diag([1 / FOURIER] * FOURIER + [1e-9])
    weights = np.linalg.solve(gram + ridge + 1e-9 * np.eye(FOURIER + 1), target[:, 0])
    model = QualityModel(mean, model.scale, weights, np.zeros(0), np.zeros(0))

    @F.arrow_udf("double")
    def value(x: pa.Array) -> pa.Array:
        return pa.array(model.value(np.stack(x.to_numpy(zero_copy_only=False))))

    bins = (rows.filter("check").select((F.round(value("x") * BINS) / BINS).alias("value"), "label")
            .groupBy("value").agg(F.count("*"), F.avg("label")).orderBy("value").toPandas())
    steps = isotonic(*bins.to_numpy(float).T) if len(bins) else (np.array([0.0, 1.0]),) * 2
    return QualityModel(mean, model.scale, weights, *steps)


def score(text: Column, model: QualityModel) -> Column:
    """Column of scores from 0 to 1; null texts count as empty."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        rows = [statistics(x.as_py() or b"") for x in texts.cast(pa.binary())]
        return pa.array(model.score(np.array(rows, float).reshape(-1, STATISTICS)))

    return scores(text)
