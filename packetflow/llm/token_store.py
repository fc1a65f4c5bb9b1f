"""Token ids of a corpus in compressed blocks that decode in parallel.

The ids are coded by a static range asymmetric numeral system: one table of frequencies,
shared by all blocks, and in each block up to 1,024 interleaved states that step together.
A block holds whole documents and is independent of all others. Every so many steps it has
a checkpoint (the states and the place in the code), from which decoding can start, and it
carries a checksum of its code. Blocks lie in ascending doc_id order in Parquet files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.llm.merge_automaton import TOKENIZER, automaton_encoder
from packetflow.llm.text_arrays import text_blocks
from packetflow.session import new_run_folder

END = 2
LANES = 1024
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 128
_BITS = 20
_LOW = np.uint64(1 << 31)


class TokenCoder:
    """Codes id sequences with one frequency table; ids that never occur have none."""

    def __init__(self, counts: np.ndarray):
        """Scale the counts to a sum of 2**20, leaving every occurring id at least 1."""
        seen = counts > 0
        if seen.sum() > 1 << _BITS - 1:
            raise ValueError("too many different ids for the frequency table")
        room = (1 << _BITS) - int(seen.sum())
        self.freq = np.where(seen, 1 + (counts / max(counts.sum(), 1) * room).astype(np.int64), 0).astype(np.uint64)
        if seen.any():
            self.freq[self.freq.argmax()] += np.uint64((1 << _BITS) - int(self.freq.sum()))
        self.start = np.cumsum(self.freq) - self.freq
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.int32), self.freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> dict:
        lanes = int(np.clip(len(ids) // 64, 1, LANES))
        steps = -(-len(ids) // lanes)
        rows = np.full(steps * lanes, ids[0] if len(ids) else 0, np.int64)
        rows[:len(ids)] = ids
        freq, start = self.freq[rows].reshape(steps, lanes), self.start[rows].reshape(steps, lanes)
        state, code, size, marks = np.full(lanes, _LOW), [], 0, []
        for step in range(steps - 1, -1, -1):
            f = freq[step]
            full = state >= f << np.uint64(63 - _BITS)
            if full.any():
                out = state[full]
                code.append(out.astype("<u4"))
                size += len(out)
                state = np.where(full, state >> np.uint64(32), state)
            whole = state // f
            state = (whole << np.uint64(_BITS)) + state - whole * f + start[step]
            if step % CHECKPOINT_STEPS == 0:
                marks.append((size, state))
        words = np.concatenate(code[::-1]).tobytes() if code else b""
        return {"n_tokens": len(ids), "lanes": lanes, "places": [size - at for at, _ in marks[::-1]],
                "states": b"".join(s.astype("<u8").tobytes() for _, s in marks[::-1]), "code": words, "checksum": zlib.crc32(words)}

    def decode(self, block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``last`` of a block, starting at the checkpoint before them."""
        if zlib.crc32(block["code"]) != block["checksum"]:
            raise ValueError("a token block is damaged")
        last = block["n_tokens"] if last is None else last
        if last <= first:
            return np.zeros(0, np.int32)
        lanes, words = block["lanes"], np.frombuffer(block["code"], "<u4")
        mark = first // lanes // CHECKPOINT_STEPS
        begin = mark * CHECKPOINT_STEPS
        state = np.frombuffer(block["states"], "<u8").reshape(-1, lanes)[mark].astype(np.uint64)
        at, out = block["places"][mark], np.empty((-(-last // lanes) - begin, lanes), np.int32)
        for row in out:
            slot = state & np.uint64((1 << _BITS) - 1)
            row[:] = self.symbol[slot]
            state = self.freq[row] * (state >> np.uint64(_BITS)) + slot - self.start[row]
            low = np.flatnonzero(state < _LOW)
            if len(low):
                state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
                at += len(low)
        return out.reshape(-1)[first - begin * lanes:last - begin * lanes]


BLOCK_SCHEMA = ("part int, block int, first_token long, doc_ids array<long>, lengths array<int>, n_tokens int, lanes int, "
                "places array<int>, states binary, code binary, checksum long")


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end: int | None = END) -> None:
    """Encode every text (null: empty), close it with ``end`` and write the blocks below ``path``.

    ``path``/counts has the frequency table, ``path``/blocks the code. Documents lie in
    ascending doc_id order, a null id first; rows that repeat an id lie side by side.
    """
    spark = docs.sparkSession

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = automaton_encoder(tokenizer)
        width = 2 if len(own.automaton.width) <= 1 << 16 else 4
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                ids, counts = own.encode(data, offsets)
                bounds = np.cumsum(counts)
                if end is not None:
                    ids, bounds = np.insert(ids, bounds, end), bounds + np.arange(1, len(bounds) + 1)
                bounds = pa.array((np.concatenate([[0], bounds]) * width).astype(np.int32))
                blob = pa.Array.from_buffers(pa.binary(), last - first, [None, bounds.buffers()[1], pa.py_buffer(ids.astype(f"<u{width}").tobytes())])
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, last - first), "width": pa.array([width] * (last - first), pa.int32()), "ids": blob})

    plain = os.path.join(new_run_folder(spark, "token-ids"), "ids")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tokenise, "doc_id long, width int, ids binary").write.option("compression", "zstd").parquet(plain)
    tokens = spark.read.parquet(plain)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 500):
                own = np.bincount(np.concatenate(list(_id_arrays(batch.slice(first, 500)))), minlength=len(totals))
                own[:len(totals)] += totals
                totals = own
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"id": pa.array(seen, pa.int32()), "n": pa.array(totals[seen], pa.int64())})

    counts = os.path.join(path, "counts")
    tokens.select("width", "ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(counts)
    coder = read_coder(spark, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first, held, keys, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def close_block() -> pa.RecordBatch:
            row = {"part": part, "block": block, "first_token": first, "doc_ids": keys, "lengths": [len(i) for i in held], **coder.encode(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], _ARROW_BLOCK)

        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), _id_arrays(batch), strict=True):
                if held and size + len(ids) > BLOCK_TOKENS:
                    yield close_block()
                    block, first, held, keys, size = block + 1, first + size, [], [], 0
                held.append(ids)
                keys.append(key)
                size += len(ids)
        if held:
            yield close_block()

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(os.path.join(path, "blocks"))


_ARROW_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("n_tokens", pa.int32()), ("lanes", pa.int32()), ("places", pa.list_(pa.int32())), ("states", pa.binary()), ("code", pa.binary()), ("checksum", pa.int64())])


def _id_arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for width, ids in zip(batch.column("width").to_pylist(), batch.column("ids"), strict=True):
        yield np.frombuffer(ids.as_buffer(), f"<u{width}").astype(np.int64)


def read_coder(spark: SparkSession, path: str) -> TokenCoder:
    """The coder of a store; its table has a row for each id of the vocabulary at most."""
    found = spark.read.parquet(os.path.join(path, "counts")).toPandas()
    counts = np.zeros(int(found.id.max()) + 1 if len(found) else 1, np.int64)
    counts[found.id] = found.n
    return TokenCoder(counts)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store: doc_id, start (ids of all documents before it), ids as 32-bit bytes."""
    coder = read_coder(spark, path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(os.path.join(path, "blocks"))
    # One row for each partition that wrote blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.selectExpr("part", "sum(n) over (order by part) - n as before")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = coder.decode(block).astype("<u4")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pa.record_batch({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()), "start": pa.array(starts + block["first_token"] + block["before"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())})

    return blocks.join(F.broadcast(before), "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all stored documents as token blocks and describe what the files hold."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    path = new_run_folder(spark, "token-store")
    write_token_store(docs, path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_store(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
