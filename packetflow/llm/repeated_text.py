"""Removal of long byte strings that occur more than once in a corpus.

Every window of 400 bytes belongs to the smallest hash of its 64-byte strings, so equal
windows always meet under the same hash, wherever they stand. Neighbouring windows with the
same hash form a segment. Segments that occur twice repeat as a whole; those that are alone
under their hash cannot repeat. Only the rest, the edges of repeated passages, is indexed:
each bucket of segments gets a run-length compressed Burrows-Wheeler transform, whose run
ends are sampled with the length of their match in suffix order. Streamed in text order, the
samples give every position's longest match elsewhere, because within a run the match only
loses one byte a step. Hashes with very many different segments are spread over all tasks
by the hashes of their windows instead.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.llm.text_arrays import _BYTE_CODES, mix, text_blocks
from packetflow.session import new_run_folder

LENGTH = 400
_GRAM = 64
_WIDTH = LENGTH - _GRAM + 1
_BASE = 0x9E3779B97F4A7C15
BUCKET_SEGMENTS = 1_500
#: Hashes with more different segments than this are compared by window.
COMMON = 500


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 2**64))


def _join(left: np.ndarray, n: int, right: np.ndarray, m: int) -> np.ndarray:
    """Hashes of n + m bytes from those of n bytes and of the m bytes after them."""
    right = right[n:]
    return left[:len(right)] * _power(m) + right


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of every 64 and every 400 bytes."""
    level = {1: _BYTE_CODES[data]}
    for n in (1, 2, 4, 8, 16, 32, 64, 128):
        level[2 * n] = _join(level[n], n, level[n], n)
        if n not in (16, 64, 128):
            del level[n]
    return mix(level[64]), mix(_join(_join(level[256], 256, level[128], 128), 384, level[16], 16))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[:len(values) - width + span], values[width - span:]) if span < width else values


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start, windows, least hash, content hash, may repeat itself) of a block's segments."""
    grams, windows = window_hashes(data)
    least = _sliding(grams, _WIDTH, np.minimum)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + LENGTH <= offsets[1:][owner]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])])
    heads = np.flatnonzero(new)
    new[heads[0]::1] |= (np.arange(len(new)) - np.repeat(heads, np.diff(np.append(heads, len(new))))) % LENGTH == 0
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(new)))
    heads, sizes = heads[inside[heads]], sizes[inside[heads]]
    # A hash that is least at two places close by may belong to text that repeats itself.
    edge = np.zeros(_WIDTH - 1, np.uint64)
    anchors = np.flatnonzero(grams == _sliding(np.concatenate([edge, least, edge]), _WIDTH, np.maximum))
    order = anchors[np.lexsort((anchors, grams[anchors]))]
    close = (grams[order][1:] == grams[order][:-1]) & (np.diff(order) < 2 * LENGTH)
    content = mix(windows[heads] * np.uint64(3) + windows[heads + sizes - 1] * np.uint64(5) + sizes.astype(np.uint64))
    return owner[heads], heads - offsets[owner[heads]], sizes, least[heads], content, np.isin(least[heads], grams[order][1:][close])


class RunIndex:
    """Burrows-Wheeler runs of several strings and the matches at their ends."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) + 1 for s in strings])
        self.starts = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + len(strings)
        text[self.starts + sizes - 1] = np.arange(len(strings))  # every string ends differently
        self.n = n = len(text)
        rank, levels, span = np.unique(text, return_inverse=True)[1], [], 1
        while True:
            levels.append((span, rank.astype(np.int32)))
            key = rank * (n + 1)
            key[:-span] += rank[span:] + 1
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            span *= 2
            if rank[order[-1]] == n - 1 or span >= n:
                break
        before = text[order - 1]
        self.heads = np.flatnonzero(before[1:] != before[:-1]) + 1
        a, b = order[self.heads - 1], order[self.heads]
        self.samples = a, b, self._match(a, b, levels)

    def _match(self, a: np.ndarray, b: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Common length of the texts at two places, from the ranks by prefix length."""
        total = np.zeros(len(a), np.int64)
        for span, rank in reversed(levels):
            x, y = np.minimum(a + total, self.n - 1), np.minimum(b + total, self.n - 1)
            total += span * (rank[x] == rank[y])
        return total

    def longest_matches(self) -> np.ndarray:
        """Per position, how far the text from there also stands elsewhere."""
        a, b, match = self.samples
        out = np.zeros(self.n, np.int64)
        for place in (a, b):  # the neighbour after and the neighbour before in suffix order
            reach = np.zeros(self.n, np.int64)
            np.maximum.at(reach, place, match + place)
            out = np.maximum(out, np.maximum.accumulate(reach) - np.arange(self.n))
        return out


def _runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _indexed(rows: pa.Table) -> pa.Table:
    strings = [s.as_py() for s in rows.column("bytes")]
    index = RunIndex(strings)
    long = index.longest_matches() >= LENGTH
    keys, begins, ends = [], [], []
    for key, start, at, string in zip(rows.column("doc").to_pylist(), rows.column("start").to_pylist(), index.starts.tolist(), strings, strict=True):
        for a, b in zip(*_runs(long[at:at + len(string)]), strict=True):
            keys.append(key)
            begins.append(start + a)
            ends.append(start + b - 1 + LENGTH)
    return pa.table({"doc": pa.array(keys, pa.int64()), "a": pa.array(begins, pa.int64()), "b": pa.array(ends, pa.int64())})


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            if len(data) >= LENGTH:
                row, start, size, least, content, own = _segments(data, offsets)
                yield pa.record_batch({
                    "doc": batch.column("doc").slice(first, last - first).take(pa.array(row)), "start": pa.array(start, pa.int64()), "windows": pa.array(size, pa.int64()),
                    "least": pa.array(least.view(np.int64)), "content": pa.array(content.view(np.int64)), "own": pa.array(own)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, doc, segments in zip(batch.column("text"), batch.column("doc").to_pylist(), batch.column("segments").to_pylist(), strict=True):
            source = text.as_buffer().to_pybytes()
            yield pa.record_batch({
                "doc": pa.array([doc] * len(segments), pa.int64()), "start": pa.array([s["start"] for s in segments], pa.int64()),
                "least": pa.array([s["least"] for s in segments], pa.int64()), "kinds": pa.array([s["kinds"] for s in segments], pa.int64()),
                "bytes": pa.array([source[s["start"]:s["start"] + s["windows"] + LENGTH - 1] for s in segments], pa.binary())})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, start, string in zip(batch.column("doc").to_pylist(), batch.column("start").to_pylist(), batch.column("bytes"), strict=True):
            found = window_hashes(np.frombuffer(string.as_buffer(), np.uint8))[1]
            yield pa.record_batch({"doc": pa.array([doc] * len(found), pa.int64()), "a": pa.array(start + np.arange(len(found)), pa.int64()), "hash": pa.array(found.view(np.int64))})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, marks in zip(batch.column("text"), batch.column("marks").to_pylist(), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            for mark in marks or []:
                depth[mark["a"]] += 1
                depth[mark["b"]] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(len(_runs(gone)[0]))
            out["kept"].append(data[~gone].tobytes())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), **{k: pa.array(v, pa.binary() if k == "kept" else pa.int64()) for k, v in out.items()}})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document.

    A byte goes if it lies in a string of 400 bytes that also starts anywhere else, in
    the same text or another; ``kept`` holds the other bytes. Null texts count as empty,
    and rows that repeat a doc_id are texts of their own.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id", text).alias("doc"))
    keyed.select("doc", "text").mapInArrow(_find, "doc long, start long, windows long, least long, content long, own boolean").write.parquet(os.path.join(folder, "segments"))
    segments = spark.read.parquet(os.path.join(folder, "segments"))

    kinds = segments.groupBy("least", "content").agg(F.count("*").alias("times"), F.max("own").alias("own"), F.min(F.struct("doc", "start", "windows")).alias("at"))
    kinds.join(kinds.groupBy("least").agg(F.count("*").alias("kinds")), "least").where("times > 1 or kinds > 1 or own").write.parquet(os.path.join(folder, "kinds"))
    kinds = spark.read.parquet(os.path.join(folder, "kinds"))
    whole = segments.join(kinds.where("times > 1").select("least", "content"), ["least", "content"]).select("doc", F.col("start").alias("a"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("b"))

    open_ones = kinds.where("kinds > 1 or own").select("at.*", "least", "kinds").groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "least", "kinds")).alias("segments"))
    keyed.select("doc", "text").join(open_ones, "doc").dropDuplicates(["doc"]).mapInArrow(
        _cut, "doc long, start long, least long, kinds long, bytes binary").write.parquet(os.path.join(folder, "open"))
    cut = spark.read.parquet(os.path.join(folder, "open"))
    buckets = cut.count() // BUCKET_SEGMENTS + 1
    few = cut.where(F.col("kinds") <= COMMON).groupBy(F.pmod(F.xxhash64("least"), F.lit(buckets))).applyInArrow(_indexed, "doc long, a long, b long")
    hashed = cut.where(F.col("kinds") > COMMON).mapInArrow(_hashed, "doc long, a long, hash long")
    many = hashed.join(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "hash").select("doc", "a", (F.col("a") + LENGTH).alias("b"))

    marks = whole.union(few).union(many).groupBy("doc").agg(F.collect_list(F.struct("a", "b")).alias("marks"))
    return keyed.join(marks, "doc", "left").select("doc_id", "text", "marks").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored document: bytes, removed bytes and runs, and the digest of what stays."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
