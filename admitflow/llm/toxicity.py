"""Toxicity scores from a linear classifier over character n-grams.

Features are the character n-grams of a text in lower case, hashed into bins, each with its
density: how often it stands in the text for the text's length, on a logarithmic scale. A word that
a long text holds once by chance so counts less than one that a text dwells on. Each feature is
scaled by its naive Bayes log-count ratio, how much denser it is in labelled toxic texts than in
others, and a logistic regression is fitted on the scaled features. Training uses a bounded
sample of labelled rows (`max_rows`); scoring reads every whole text. Only text enters a score.

Null and empty texts have no features and score as the intercept says. Rows without a label are
not used for training. If all labels agree, or there are none, every score is the base rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.operators.materialize import materialize

SIZES = (4, 5)
BINS = 1 << 18
MAX_ROWS = 12_000
MAX_FEATURES = 1_000
# Added to a text's length, so that one n-gram does not dominate a short text.
EXTRA_CHARS = 300
# Densities are whole multiples of 1 / STEPS, so their sums don't depend on the order of rows.
STEPS = 256


@dataclass(frozen=True)
class ToxicityModel:
    intercept: float
    bins: np.ndarray
    weights: np.ndarray


def ngram_bins(text: str | None) -> np.ndarray:
    """The bin of every character n-gram of a text, repeats included."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    out = []
    for size in SIZES:
        if len(chars) >= size:
            h = np.full(len(chars) - size + 1, size, np.uint32)
            for i in range(size):
                h = (h ^ chars[i : i + len(h)]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            out.append(h % np.uint32(BINS))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def densities(text: str | None, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct bins of a text that are `used` (a flag per bin), and the density of each."""
    bins = ngram_bins(text)
    held, times = np.unique(bins[used[bins]], return_counts=True)
    return held, np.rint(STEPS * np.log1p(1000 * times / (len(text or "") + EXTRA_CHARS)))


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bin: its summed density in a partition's toxic and other texts, and how many hold it."""
    sums, texts, every = np.zeros((2, BINS), np.int64), np.zeros(BINS, np.int64), np.ones(BINS, bool)
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            held, density = densities(text, every)
            sums[toxic][held] += density.astype(np.int64)
            texts[held] += 1
    held = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (held, sums[1][held], sums[0][held], texts[held])], ["bin", "toxic", "other", "texts"])


def _choose_features(counts: DataFrame, n_toxic: int, n_other: int, max_features: int) -> tuple[np.ndarray, np.ndarray]:
    """The bins that tell the classes apart best, with their log-count ratios."""
    rows = np.array(counts.groupBy("bin").agg(F.sum("toxic"), F.sum("other"), F.sum("texts")).orderBy("bin").collect(), np.int64).reshape(-1, 4)
    bins, toxic, other, texts = rows[:, 0], rows[:, 1] / STEPS, rows[:, 2] / STEPS, rows[:, 3]
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))
    strength = np.where(texts >= 3, np.abs(ratio) * np.sqrt(toxic / n_toxic + other / n_other), 0)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:max_features])
    chosen = chosen[strength[chosen] > 0]
    return bins[chosen], ratio[chosen]


def _fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ratio: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> tuple[float, np.ndarray]:
    """Logistic regression on the scaled features by accelerated gradient steps. A text's features
    are the places of its bins in `ratio` and their densities."""
    row = np.repeat(np.arange(len(features)), [len(places) for places, _ in features])
    col = np.concatenate([places for places, _ in features]).astype(np.int64)
    value = np.concatenate([density for _, density in features]) * ratio[col]
    scale = 1 / np.sqrt(max(1e-9, np.bincount(row, value**2, len(features)).mean()))
    value = value * scale
    w, bias = np.zeros(len(ratio)), float(np.log(labels.mean() / (1 - labels.mean())))
    m, v, mb, vb = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, value * w[col], len(features)), -30, 30))) - labels
        gradient, shift = np.bincount(col, value * error[row], len(w)) / len(labels) + penalty * w, error.mean()
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        mb, vb = 0.9 * mb + 0.1 * shift, 0.999 * vb + 0.001 * shift**2
        w -= 0.1 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
        bias -= 0.05 * mb / (1 - 0.9**step) / (np.sqrt(vb / (1 - 0.999**step)) + 1e-9)
    return bias, w * scale


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fits the classifier on the labelled documents (`labels`: doc_id, toxic 0 or 1), at most
    `max_rows` of them, chosen by a hash of the id."""
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicityModel(20.0 if 1 in n else -20.0, np.zeros(0, np.int64), np.zeros(0))
    bins, ratio = _choose_features(rows.mapInArrow(_count_bins, "bin long, toxic long, other long, texts long"), n[1], n[0], max_features)
    used = np.zeros(BINS, bool)
    used[bins] = True

    def features(texts: pa.Array) -> pa.Array:
        found = [densities(t, used) for t in texts.to_pylist()]
        return pa.array([{"places": np.searchsorted(bins, held), "densities": d} for held, d in found], pa.struct([("places", pa.list_(pa.int64())), ("densities", pa.list_(pa.float64()))]))

    held = rows.select(F.arrow_udf(features, "struct<places: array<long>, densities: array<double>>")("text").alias("f"), "toxic").select("f.*", "toxic").collect()
    intercept, weights = _fit([(np.array(r[0], np.int64), np.array(r[1], float)) for r in held], np.array([r[2] for r in held], float), ratio)
    return ToxicityModel(intercept, bins, weights * ratio)


def score(model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is toxic."""
    table = np.zeros(BINS)
    table[model.bins] = model.weights

    def scores(texts: pa.Array) -> pa.Array:
        used, out = table != 0, []
        for text in texts.to_pylist():
            held, density = densities(text, used)
            out.append(model.intercept + table[held] @ density)
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, float), -500, 500))), pa.float64())

    return F.arrow_udf(scores, "double").asNondeterministic()(text)
