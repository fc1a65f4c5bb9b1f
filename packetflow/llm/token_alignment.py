"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both token sequences of a text spell the same bytes. Two pointers walk along them, and the
one whose token ends first moves on; where both end together, the text can be cut for both
tokenizers. All texts of a block are walked at once: one state vector holds the pointers of
all of them, each step moves every text on by a token, and finished texts leave the vector.
Long texts take part as several runs, so that no text keeps the others waiting.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packetflow.llm import pieces
from packetflow.llm.merge_automaton import TOKENIZER, automaton_encoder
from packetflow.llm.text_arrays import ragged, text_blocks
from packetflow.session import new_run_folder

RUN_TOKENS = 256
CHUNK_LINKS = 3_000_000


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two token sequences over the same bytes, given where their tokens end.

    Texts may lie one after the other. Returns the links, as places in the first and in the
    second sequence in the order of the steps, and per token whether the other sequence has
    one that ends there as well. Every token has at least one byte.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    a = np.arange(0, len(ends_a), RUN_TOKENS)
    stop = np.minimum(a + RUN_TOKENS, len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), "right") if len(a) else a
    links_a, links_b = [a], [b]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cut_a[a[both]] = True
        cut_b[b[both]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        left = a < stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
        links_a.append(a)
        links_b.append(b)
    return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b


class PieceLabels:
    """The bytes of a SentencePiece model's pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.library = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        labels = []
        for i in range(self.library.get_piece_size()):
            name = self.library.id_to_piece(i)
            plain = not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i))
            labels.append(bytes([int(name[3:5], 16)]) if self.library.is_byte(i) else name.replace("▁", " ").encode() if plain else b"")
        self.width = np.array([len(x) for x in labels])
        self.at = np.cumsum(self.width) - self.width
        self.labels = np.frombuffer(b"".join(labels), np.uint8)


@lru_cache(1)
def piece_labels(path: str) -> PieceLabels:
    return PieceLabels(path)


class GroupWriter:
    """Writes the groups of aligned tokens as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        self.ids = ids
        self.words = [f"{i}{mark}" for mark in (",", "|", ";") for i in range(ids)]

    def digests(self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups; ``n_a`` and ``n_b`` are the texts' token counts."""
        before_a, before_b = np.concatenate([[0], np.flatnonzero(cut_a) + 1]), np.concatenate([[0], np.flatnonzero(cut_b) + 1])
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        out = np.empty(len(ids_a) + len(ids_b), np.int64)
        out[np.arange(len(ids_a)) + before_b[group_a]] = ids_a + np.where(cut_a, self.ids, 0)
        out[np.arange(len(ids_b)) + before_a[group_b + 1]] = ids_b + np.where(cut_b, 2 * self.ids, 0)
        bounds = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        words = self.words
        return [hashlib.sha256("".join([words[i] for i in out[a:b].tolist()])[:-1].encode()).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)]


_CHUNK = "chunk string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, pairs array<long>, docs array<int>"


def _place_width(pairs: int) -> int:
    """Bytes of a link's place in its chunk's list of pairs."""
    return 2 if pairs <= 1 << 16 else 4


def _aligned(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """One row per document, in chunks whose first row lists the chunk's id pairs.

    ``links`` are places in that list, ``docs`` how many of the chunk's documents
    hold each pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = automaton_encoder(tokenizer, specials=False), piece_labels(model)
        writer = GroupWriter(max(len(first.automaton.width), len(second.width)))
        task, chunk, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            keys, shas = pa.concat_arrays([h[0] for h in held]), [s for h in held for s in h[1]]
            n_a, n_b, n_groups, n_links, pairs = (np.concatenate([h[i] for h in held]) for i in range(2, 7))
            known, which = np.unique(pairs, return_inverse=True)
            owner = np.repeat(np.arange(len(n_links)), n_links)
            own = np.unique(which * len(n_links) + owner) // max(len(n_links), 1)
            bounds = np.concatenate([[0], np.cumsum(n_links)]).tolist()
            width = _place_width(len(known))
            blob = which.astype(f"<u{width}").tobytes()
            lists = np.zeros(len(keys) + 1, np.int32)
            lists[1:] = len(known)
            return pa.record_batch({
                "chunk": pa.array([f"{task}-{chunk}"] * len(keys)), "doc_id": keys, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": pa.array(shas, pa.string()),
                "links": pa.array([blob[width * a:width * b] for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
                "pairs": pa.ListArray.from_arrays(pa.array(lists), pa.array(known)), "docs": pa.ListArray.from_arrays(pa.array(lists), pa.array(np.bincount(own, minlength=len(known)).astype(np.int32)))})

        for batch in batches:
            texts = pc.binary_join_element_wise(pa.scalar(" "), batch.column("text"), pa.scalar(""))
            for a, b, data, offsets in text_blocks(texts):
                held.append((batch.column("doc_id").slice(a, b - a), *_align_block(first, second, writer, data, offsets)))
                size += len(held[-1][-1])
                if size > CHUNK_LINKS:
                    yield close()
                    chunk, held, size = chunk + 1, [], 0
        if held:
            yield close()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _CHUNK)


def _align_block(first, second: PieceLabels, writer: GroupWriter, data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Per text: digest, token, group and link counts; and the id pairs of all links in text order."""
    n = len(offsets) - 1
    blob = data.tobytes()
    # A null text has no bytes here, an empty one only the space before it.
    texts = [blob[a + 1:b].decode() for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
    ids_a, n_a = first.encode(data, offsets)
    found = second.library.encode(texts, num_threads=1)
    n_b = np.array([len(i) for i in found], np.int64)
    ids_b = np.fromiter((i for ids in found for i in ids), np.int64, int(n_b.sum()))
    width_a, width_b = first.automaton.width[ids_a], second.width[ids_b]

    # Only texts that both sequences spell out byte for byte are aligned.
    owner_a, owner_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)
    lengths = np.diff(offsets)
    right = (lengths > 1) & (np.bincount(owner_b, width_b, n) == lengths) & (np.bincount(owner_a, width_a, n) == lengths)
    keep_b = right[owner_b]
    spelt = second.labels[ragged(second.at[ids_b[keep_b]], width_b[keep_b])]
    places = ragged(offsets[:-1][right], lengths[right])
    right[np.searchsorted(offsets, places[spelt != data[places]], "right") - 1] = False
    keep_a, keep_b = right[owner_a], right[owner_b]
    ids_a, ids_b, n_a, n_b = ids_a[keep_a], ids_b[keep_b], np.where(right, n_a, 0), np.where(right, n_b, 0)

    link_a, link_b, cut_a, cut_b = align(np.cumsum(width_a[keep_a]), np.cumsum(width_b[keep_b]))
    owner = owner_a[keep_a]
    n_links = np.bincount(owner[link_a], minlength=n)
    order = np.argsort(owner[link_a].astype(np.uint16), kind="stable") if n < 1 << 16 else np.argsort(owner[link_a], kind="stable")
    digests = np.full(n, "", object)
    digests[right] = writer.digests(ids_a, ids_b, cut_a, cut_b, n_a[right], n_b[right])
    return digests.tolist(), n_a, n_b, np.bincount(owner, cut_a, n).astype(np.int64), n_links, (ids_a[link_a] << 32 | ids_b[link_b])[order]


def _add_counts(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Look the links of a chunk's documents up in the counts of its id pairs."""
    order = np.argsort(counts.column("pair").to_numpy())
    n, best = counts.column("n").to_numpy()[order], counts.column("best").to_numpy(zero_copy_only=False)[order]
    sums, bests, places_as = [], [], f"<u{_place_width(len(n))}"
    for links in rows.column("links"):
        places = np.frombuffer(links.as_buffer(), places_as)
        sums.append(int(n[places].sum()))
        bests.append(int(best[places].sum()))
    return rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", pa.array(bests, pa.int64())).append_column(
        "count_sum", pa.array(sums, pa.int64())).append_column("groups_sha256", rows.column("groups_sha256"))


def align_tokenizers(docs: DataFrame, tokenizer: str, model: str) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (A) with a SentencePiece model (B) over all documents.

    Returns the documents and the id pairs. The pairs (a, b, n, best) are all that are linked
    anywhere, with the number of documents that link them and whether no other pair of the
    same A id has more. The documents have their token, group and link counts, ``n_best``
    (links of best pairs), ``count_sum`` (the pairs' document counts, over all links) and the
    digest of their groups. A space is put before each text, as the model does. Null and empty
    texts, and texts that a tokenizer does not reproduce byte for byte, have no tokens, zeros
    and an empty digest. Rows that repeat a doc_id count as documents of their own.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "token-alignment")
    path = os.path.join(folder, "documents")
    _aligned(docs, tokenizer, model).write.option("compression", "zstd").parquet(path)
    stored, lists = (spark.read.schema(_CHUNK).parquet(path) for _ in range(2))
    listed = lists.where("size(pairs) > 0").select("chunk", F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("chunk", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    totals = listed.groupBy("pair").agg(F.sum("docs").alias("n"))
    # A token has no more partners than the other vocabulary has tokens.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals.withColumn("best", F.col("n") == most).write.parquet(os.path.join(folder, "pairs"))
    pairs = spark.read.parquet(os.path.join(folder, "pairs"))
    counts = listed.select("chunk", "pair").join(pairs, "pair")
    rows = stored.drop("pairs", "docs").groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        _add_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return rows, pairs.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n", "best")


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align two tokenizers over all stored documents; ``tokenizers`` is the folder of their files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return align_tokenizers(docs, os.path.join(folder, TOKENIZER), os.path.join(folder, pieces.MODEL))[0]
