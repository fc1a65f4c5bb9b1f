"""Languages of documents that may mix several of them.

Every language has a table of letter trigram probabilities. The likelihood of a word in a
language is the product over its trigrams, and a document is a mixture: each word comes
from one language, drawn by the document's proportions, which expectation-maximisation
estimates. The set of languages grows one by one, in the order of their proportions, while
the likelihood gains more than a penalty for each further language.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents that a language's table is built from, at most about this many.
TRAINING_ROWS = 4_000
BUCKETS = 1 << 16
UNKNOWN = "und"
_BLOCK_CHARS = 500_000


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One trigram bucket per letter; the letters at which words start; each word's text.

    Whatever is not a letter counts as a word's edge.
    """
    lower = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    solid = _letters()[codes]
    codes = np.where(solid, codes, 0).astype(np.uint32)
    at = np.flatnonzero(solid)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) ^ codes[at] * np.uint32(0x85EBCA77) ^ (codes[at + 1] + np.uint32(7)) * np.uint32(0xC2B2AE3D)
    grams = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    starts = np.flatnonzero(~solid[at - 1])
    ends = np.cumsum([len(t) + 1 for t in lower]) + 1
    return grams, starts, np.searchsorted(ends, at[starts], "right")


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= _BLOCK_CHARS):
            size += len(texts[last])
            last += 1
        yield first, last
        first = last


@dataclass
class LanguageModel:
    names: list[str]
    log_p: np.ndarray  # buckets x languages

    def mixtures(self, texts: list[str], penalty: float = 2.0, rounds: int = 6) -> np.ndarray:
        """Language proportions, texts x languages; all zero where there is no letter."""
        grams, starts, owner = _trigrams(texts)
        shares = np.zeros((len(texts), len(self.names)))
        if not len(starts) or not self.names:
            return shares
        fit = np.add.reduceat(self.log_p[grams], starts, axis=0).astype(np.float64)
        fit = np.exp(np.maximum(fit - fit.max(1, keepdims=True), -30))
        bounds = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        own, words = owner[bounds], np.diff(np.append(bounds, len(owner)))
        n, languages = len(own), len(self.names)

        def estimate(fit: np.ndarray, bounds: np.ndarray, words: np.ndarray, mix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = np.repeat(np.arange(len(words)), words)
            for _ in range(rounds):
                part = fit * mix[rows]
                part /= part.sum(1, keepdims=True)
                mix = np.add.reduceat(part, bounds, axis=0) / words[:, None]
                mix = np.where(mix > 1e-9, mix, 0)
            return mix, np.add.reduceat(np.log((fit * mix[rows]).sum(1)), bounds)

        ranking = np.argsort(-estimate(fit, bounds, words, np.full((n, languages), 1 / languages))[0], axis=1, kind="stable")
        alone = np.add.reduceat(np.log(fit), bounds, axis=0)
        best = np.zeros((n, languages))
        best[np.arange(n), alone.argmax(1)] = 1
        reached, open_rows = alone.max(1), np.arange(n)
        for size in range(2, languages + 1):
            keep = np.repeat(np.isin(np.arange(n), open_rows), words)
            sizes = words[open_rows]
            allowed = np.zeros((len(open_rows), languages))
            np.put_along_axis(allowed, ranking[open_rows, :size], 1 / size, 1)
            mix, likelihood = estimate(fit[keep], np.cumsum(sizes) - sizes, sizes, allowed)
            better = likelihood - penalty * np.log(sizes + 1) > reached[open_rows]
            open_rows = open_rows[better]
            if not len(open_rows):
                break
            best[open_rows], reached[open_rows] = mix[better], likelihood[better]
        shares[own] = best
        return shares


def train_language_model(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Build trigram tables from (text, lang), about ``max_rows`` documents a language.

    Rows without a language teach nothing. Documents are picked by a hash of their text.
    """
    docs = docs.select("text", "lang").where("lang is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    names = sorted(sizes)
    limit = F.create_map(*[F.lit(x) for n in names for x in (n, int(1e6 * min(1, max_rows / sizes[n])))])
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            texts, langs = [t or "" for t in batch.column("text").to_pylist()], batch.column("lang").to_pylist()
            for first, last in _blocks(texts):
                grams, starts, owner = _trigrams(texts[first:last])
                if len(starts):
                    lang = np.array([names.index(x) for x in langs[first:last]])[owner]
                    lang = np.repeat(lang, np.diff(np.append(starts, len(grams))))
                    totals += np.bincount(lang * BUCKETS + grams, minlength=totals.size).reshape(totals.shape)
        lang, gram = np.nonzero(totals)
        yield pa.record_batch({"lang": pa.array(lang, pa.int32()), "gram": pa.array(gram, pa.int32()), "n": totals[lang, gram]})

    found = picked.mapInArrow(count, "lang int, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((BUCKETS, len(names)))
    totals[found.gram, found.lang] = found.n
    totals += 0.05
    return LanguageModel(names, np.log(totals / totals.sum(0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred, score and the map ``languages`` of proportions.

    ``score`` is the proportion of the predicted language. A text without any letter, or
    null, is ``und`` with score 0 and no languages.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            parts = [model.mixtures(texts[a:b]) for a, b in _blocks(texts)]
            shares = np.concatenate(parts) if parts else np.zeros((0, len(model.names)))
            top = shares.max(1, initial=0)
            names = [model.names[i] if s else UNKNOWN for i, s in zip(shares.argmax(1) if model.names else top, top, strict=True)]
            maps = [[(model.names[i], row[i]) for i in np.flatnonzero(row)] for row in shares]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(np.minimum(top, 1.0)),
                "languages": pa.array(maps, pa.map_(pa.string(), pa.float64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string, double>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all stored documents, learned without the held-out third."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
