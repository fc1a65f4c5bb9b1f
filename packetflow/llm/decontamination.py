"""Benchmark passages in documents, reworded ones included.

Passages are compared by latent meaning: a randomised singular value decomposition of the
corpus's TF-IDF passages gives every term a short vector, and a passage is the sum of its
terms. One pass over the corpus gathers all that the decomposition needs: the passages that
hold each term, and the product of the term matrix with a random one (Nystrom's method then
yields the singular vectors). A run of a document's words counts if it points the same way as
the item and shares a long common subsequence of words with it. Where the subsequence is only
just long enough, the run must also hold most of the item's answer, which is taken to be its
rarest terms.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.llm.text_arrays import LOWER, text_blocks, word_hashes

TERMS = 1 << 15
RANK = 32
PASSAGE = 64
STEP = 8
#: Items of fewer words count only where all their words stand in a row; parts of them are in any text.
SHORTEST_REWORDED = 8
ITEM_BLOCK = 10_000
MIN_COSINE = 0.55
MIN_SUBSEQUENCE = 0.6
#: A find with fewer shared words than this above the minimum must hold the item's answer too.
BORDERLINE = 2
ANSWER_TERMS = 5
_CHUNKS = 32

#: Bytes in lower case, ASCII punctuation as spaces.
_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32

#: First two bytes of characters written without spaces between words: Thai, Lao, Burmese, Khmer,
#: Chinese and Japanese, with the wide punctuation among them.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE380, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBD), (0xF0A0, 0xF0B3)):
    _UNSPACED[_first:_last + 1] = True


def _set_apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put spaces around every character of a script without them, so that each is a word."""
    lead = np.flatnonzero(data[:-2] >= 0xE0)
    lead = lead[_UNSPACED[data[lead].astype(np.int64) << 8 | data[lead + 1]]]
    if not len(lead):
        return data, offsets
    edges = np.union1d(lead, np.minimum(lead + 3 + (data[lead] >= 0xF0), len(data)))
    return np.insert(data, edges, 32), offsets + np.searchsorted(edges, offsets)


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, data, offsets in text_blocks(texts):
        yield first, *word_hashes(*_set_apart(_PLAIN[data], offsets))


def _pieces(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of consecutive runs of ``length`` words that never cross a row."""
    sizes = np.diff(bounds)
    runs = -(-sizes // length)
    place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.repeat(bounds[:-1], runs) + place * length


@dataclass
class TermSpace:
    """A vector for every term bucket; ``weight`` is the inverse document frequency."""

    weight: np.ndarray
    vectors: np.ndarray


def fit_term_space(docs: DataFrame) -> TermSpace:
    """Decompose the TF-IDF matrix of all passages of the documents."""
    probe = np.random.default_rng(10).standard_normal((TERMS, RANK)).astype(np.float32)
    width = TERMS // _CHUNKS

    def emit(total: dict[int, np.ndarray], salt: int) -> pa.RecordBatch:
        return pa.record_batch({"chunk": pa.array(list(total), pa.int32()), "salt": pa.array([salt] * len(total), pa.int32()), "part": pa.array([t.tobytes() for t in total.values()], pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS, RANK + 2))
        for batch in batches:
            for _, words, bounds in _words(batch.column("text")):
                if not len(words):
                    continue
                starts = _pieces(bounds, PASSAGE)
                passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
                pairs, counts = np.unique((words >> np.uint64(49)).astype(np.int64) * len(starts) + passage, return_counts=True)
                term, passage = np.divmod(pairs, len(starts))
                sums = np.add.reduceat(probe[(words >> np.uint64(49)).astype(np.int64)], starts, axis=0)
                heads = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
                total[term[heads], :RANK] += np.add.reduceat(sums[passage] * counts[:, None].astype(np.float32), heads, axis=0)
                total[term[heads], RANK] += np.diff(np.append(heads, len(term)))
                total[:, RANK + 1] += len(starts)
        yield emit({i: total[i * width:(i + 1) * width] for i in range(_CHUNKS)}, TaskContext.get().partitionId() % 64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column("chunk").to_pylist(), batch.column("part"), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(part.as_buffer())
        yield emit(total, 0)

    schema = "chunk int, salt int, part binary"
    sums = docs.select("text").mapInArrow(gather, schema).repartition("chunk", "salt").mapInArrow(add, schema).repartition("chunk").mapInArrow(add, schema)
    total = np.zeros((TERMS, RANK + 2))
    for row in sums.collect():  # one row a chunk
        total[row.chunk * width:(row.chunk + 1) * width] += np.frombuffer(row.part).reshape(width, -1)
    product, holders, passages = total[:, :RANK], total[:, RANK], total[0, RANK + 1]
    weight = np.log((passages + 1) / (holders + 1)) + 0.1
    core = probe.T.astype(float) @ product
    values, turn = np.linalg.eigh((core + core.T) / 2)
    good = values > max(values.max(), 1e-9) * 1e-9
    if not good.any():
        return TermSpace(weight, np.zeros((TERMS, RANK), np.float32))
    basis = np.linalg.svd(weight[:, None] * product @ (turn[:, good] / np.sqrt(values[good])), full_matrices=False)[0]
    return TermSpace(weight, (weight[:, None] * basis).astype(np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


class Item:
    """A benchmark item's words, ready to be matched in order."""

    def __init__(self, item_id: int, words: np.ndarray, space: TermSpace):
        self.item_id, self.n, self.words = item_id, len(words), words
        self.fewest = self.n
        if self.n >= SHORTEST_REWORDED:
            self.fewest -= int((1 - MIN_SUBSEQUENCE) * self.n + 1e-6)
        self.step = max(STEP, self.n // STEP)
        #: Words compared at a time: the item's length and room for a shifted start and added words.
        self.reach = self.n + 2 * self.step
        terms = (words >> np.uint64(49)).astype(np.int64)
        self.vector = _unit(space.vectors[terms].sum(0))
        self.places: dict[int, int] = {}
        for i, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << i
        rare = {w: -space.weight[t] for w, t in zip(words.tolist(), terms, strict=True)}
        self.rarest = sorted(rare, key=lambda w: (rare[w], w))
        self.answer = self.rarest[:ANSWER_TERMS]

    def subsequence(self, words: list[int]) -> int:
        """Length of the longest common subsequence with these words."""
        full = (1 << self.n) - 1
        row = full
        for places in filter(None, map(self.places.get, words)):
            hit = row & places
            row = (row + hit | row - hit) & full
        return self.n - row.bit_count()

    def answered(self, words: list[int]) -> bool:
        return sum(w in words for w in self.answer) > len(self.answer) / 2

    def cosine(self, words: np.ndarray, space: TermSpace) -> float:
        """Highest cosine of the item with a run of its length among these words."""
        total = np.cumsum(space.vectors[(words >> np.uint64(49)).astype(np.int64)], axis=0, dtype=float)
        total = np.concatenate([np.zeros((1, RANK)), total])
        run = min(self.n, len(words))
        return float((_unit(total[run:] - total[:-run]) @ self.vector).max())

    def best_place(self, words: np.ndarray, space: TermSpace) -> tuple[float, float]:
        """(subsequence share, cosine) where these words match the item best, or zeros."""
        best = (0.0, 0.0)
        if self.n < SHORTEST_REWORDED:
            whole = len(words) >= self.n and (np.lib.stride_tricks.sliding_window_view(words, self.n) == self.words).all(1).any()
            return (1.0, 1.0) if whole else best
        if self.subsequence(words.tolist()) < self.fewest:  # nor does any part of them reach it
            return best
        for i in range(0, len(words), self.step):
            part = words[i:i + self.reach]
            shared = self.subsequence(part.tolist())
            if shared < self.fewest or shared < self.fewest + BORDERLINE and not self.answered(part.tolist()):
                continue
            cosine = self.cosine(part, space)
            if cosine >= MIN_COSINE:
                best = max(best, (shared / self.n, cosine))
        return best


class Items:
    """Benchmark items with an index of their rarer words.

    A find lacks at most ``n - fewest`` of an item's words. So of any larger set of them it
    holds the rest, and a text that holds fewer of the indexed ones cannot be a find.
    """

    def __init__(self, items: list[Item]):
        self.items = items
        self.needed = np.zeros(len(items), np.int64)
        #: Texts are looked up in stretches of two spans; every part to compare lies within one.
        self.span = np.array([1 << (item.reach - 1).bit_length() for item in items], np.int64)
        entries = []
        for i, item in enumerate(items):
            self.needed[i] = item.fewest - item.n
            for word in item.rarest:
                if self.needed[i] > item.fewest // 6:
                    break
                entries.append((word, i, item.places[word].bit_count()))
                self.needed[i] += entries[-1][2]
        entries.sort()
        self.words, self.first = np.unique(np.array([w for w, _, _ in entries], np.uint64), return_index=True)
        self.counts = np.diff(np.append(self.first, len(entries)))
        self.holder = np.array([i for _, i, _ in entries], np.int64)
        self.times = np.array([n for _, _, n in entries], np.int64)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.words >> np.uint64(44)] = True

    def stretches(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(row, item, words) of every stretch that holds enough of the item's indexed words."""
        at = np.flatnonzero(self.seen[words >> np.uint64(44)])
        word = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        known = self.words[word] == words[at]
        at, word = at[known], word[known]
        n = self.counts[word]
        entry = np.repeat(self.first[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin = np.repeat(bounds[np.searchsorted(bounds, at, "right") - 1], n)
        at, span = np.repeat(at, n), self.span[self.holder[entry]]
        start = at - (at - begin) % span
        earlier = start > begin
        start = np.concatenate([start, (start - span)[earlier]])
        keys = np.sort(start * len(self.holder) + np.concatenate([entry, entry[earlier]]))
        start, entry = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(self.holder))  # each word once a stretch
        pairs, place = np.unique(start * len(self.items) + self.holder[entry], return_inverse=True)
        held = np.bincount(place, self.times[entry], len(pairs))
        for pair in pairs[held >= self.needed[pairs % len(self.items)]].tolist():
            start, i = divmod(pair, len(self.items))
            row = int(np.searchsorted(bounds, start, "right")) - 1
            yield row, i, words[start:min(start + 2 * int(self.span[i]), bounds[row + 1])]


def _search(texts: pa.Array, known: Items, space: TermSpace) -> Iterator[tuple[int, int, float, float]]:
    """(row, item_id, cosine, subsequence) of each item found in a text, at its best place.

    Most passages of one language point roughly the same way, so the cosine alone leaves too
    many candidates. It is taken last, where enough words are shared; the order of the checks
    does not change what passes all of them.
    """
    for first, words, bounds in _words(texts):
        if not len(words) or not known.items:
            continue
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for row, i, part in known.stretches(words, bounds):
            best[row, i] = max(best.get((row, i), (0.0, 0.0)), known.items[i].best_place(part, space))
        for (row, i), (share, cosine) in best.items():
            if share:
                yield first + row, known.items[i].item_id, cosine, share


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, subsequence) for every item found in a document.

    ``benchmark`` has (item_id, text) and is searched in blocks of bounded size. Null and
    empty texts hold nothing; items of fewer than eight words are found only word for word. A
    repeated item or document gives its rows again.
    """
    space = fit_term_space(docs)
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = -(-benchmark.count() // ITEM_BLOCK)
    schema = "doc_id long, item_id long, cosine double, subsequence double"
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        texts = pa.array([r.text for r in rows], pa.string())
        items = Items([Item(rows[first + j].item_id, words[a:b], space) for first, words, bounds in _words(texts)
                       for j, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a])

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(_search(batch.column("text"), items, space))
                row, item, cosine, share = zip(*hits, strict=True) if hits else ((),) * 4
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "item_id": pa.array(item, pa.int64()),
                    "cosine": pa.array(cosine, pa.float64()), "subsequence": pa.array(share, pa.float64())})

        found = found.union(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a stored document."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return find_leaks(read("documents"), read("benchmark"))
