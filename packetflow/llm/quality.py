"""Quality scores for documents, learned from preference pairs.

A Bradley-Terry model: the chance that document a is preferred to document b is
sigmoid(s(a) - s(b)), where s is linear in surface features of the text (how much of it
is letters, digits, symbols or capitals, how long its words and lines are, how often
words and lines repeat, how often each common symbol occurs). A pair is any labelled good
document beside a labelled bad one. Scores are then set so that the accepting limit falls
on the quantile of the labelled scores that parts the two labels best.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.llm.text_arrays import LOWER, SPACES, text_blocks, word_hashes

#: Labelled documents that a model is fitted on, at most about this many.
TRAINING_ROWS = 20_000
#: Documents whose score reaches this are accepted.
ACCEPT = 0.7

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SYMBOLS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def text_features(texts: pa.Array) -> np.ndarray:
    """Surface features, one row per text; an empty text has zeros beside its length."""
    out = []
    for first, last, data, offsets in text_blocks(texts):
        size = np.diff(offsets)
        some = np.maximum(size, 1)

        def total(of: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(of, dtype=np.int64)])[offsets])

        words, bounds = word_hashes(LOWER[data], offsets)
        n_words = np.maximum(np.diff(bounds), 1)
        n_lines = total(data == 10) + 1
        distinct, largest = np.zeros(last - first), np.zeros(last - first)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b > a:
                counts = np.unique(words[a:b], return_counts=True)[1]
                distinct[i], largest[i] = len(counts), counts.max()
        capital, letter = total(_CAPITAL[data]), total(_LETTER[data])
        columns = [
            np.log1p(size), np.log1p(np.diff(bounds)), letter / some, capital / np.maximum(letter, 1), total(_DIGIT[data]) / some,
            total(SPACES[data]) / some, letter / n_words / 10, np.log1p(n_words / n_lines), distinct / n_words,
            distinct / np.sqrt(n_words) / 10, largest / n_words,
        ]
        columns += [np.minimum(1, 5 * total(data == symbol) / n_words) for symbol in _SYMBOLS]
        out.append(np.stack(columns, 1))
    return np.concatenate(out) if out else np.zeros((0, 11 + len(_SYMBOLS)))


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    slope: float
    limit: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        return np.concatenate([x, x * x / 8], 1) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; ACCEPT exactly at the chosen quantile."""
        logit = self.slope * (self.raw(features) - self.limit) + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def fit_bradley_terry(features: np.ndarray, good: np.ndarray, rounds: int = 400, penalty: float = 1e-3) -> QualityModel:
    """Fit on labelled feature rows by gradient steps over fresh random pairs.

    Labels of one kind only leave nothing to compare; every document then scores alike,
    on the side of that label.
    """
    centre, spread = features.mean(0), features.std(0) + 1e-3
    model = QualityModel(centre, spread, np.zeros(2 * features.shape[1]), 1.0, 0.0)
    if good.all() or not good.any():
        model.limit = 0.0 if good.any() else 1.0
        return model
    x = np.clip((features - centre) / spread, -8, 8)
    x = np.concatenate([x, x * x / 8], 1)
    better, worse = x[good], x[~good]
    draw = np.random.default_rng(6)
    weights, mean, square = model.weights, np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, rounds + 1):
        ahead = better[draw.integers(0, len(better), 4096)] - worse[draw.integers(0, len(worse), 4096)]
        miss = 1 / (1 + np.exp(np.clip(ahead @ weights, -40, 40)))
        slope = penalty * weights - ahead.T @ miss / len(ahead)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights = weights
    raw = model.raw(features)
    order = np.argsort(raw)
    # Balanced errors of rejecting the lowest i scores: bad ones kept, good ones lost.
    kept_bad = 1 - np.concatenate([[0], np.cumsum(~good[order])]) / len(worse)
    lost_good = np.concatenate([[0], np.cumsum(good[order])]) / len(better)
    cut = int(np.argmin(kept_bad + 2 * lost_good))
    ranked = raw[order]
    model.limit = float((ranked[max(cut - 1, 0)] + ranked[min(cut, len(ranked) - 1)]) / 2)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on labelled documents: about ``max_rows`` of them, picked by a hash of their id.

    ``labels`` holds (doc_id, quality); rows whose quality is not 0 or 1 teach nothing.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)").distinct()
    share = max_rows / max(labels.count(), max_rows)
    few = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    picked = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column("text")).astype(np.float32)
            yield pa.record_batch({"quality": batch.column("quality"), "x": pa.array([r.tobytes() for r in rows], pa.binary())})

    rows = picked.mapInArrow(measure, "quality int, x binary").collect()
    if not rows:
        width = text_features(pa.array([""])).shape[1]
        return fit_bradley_terry(np.zeros((1, width)), np.ones(1, bool))
    rows.sort(key=lambda r: (bytes(r.x), r.quality))
    return fit_bradley_terry(np.stack([np.frombuffer(r.x, np.float32) for r in rows]).astype(float), np.array([r.quality == 1 for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document; null and empty texts are scored as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(text_features(batch.column("text"))), pa.float64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, score double")


def accept_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents whose score reaches ACCEPT, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_features(batch.column("text"))) >= ACCEPT))

    return docs.mapInArrow(keep, docs.schema)


def held_out(column: str, folds: int, fold: int) -> F.Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored documents with a model that never saw the held-out quarter."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    model = train_quality_model(docs, labels.where(~held_out("doc_id", 4, 2)))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
