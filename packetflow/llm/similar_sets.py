"""Groups of documents whose sets of word shingles are similar by Jaccard's measure.

A size-aware join. Linked sets share nearly all of their shingles, so two filters with no
false negatives leave few sets: each set's smallest hashes must hold enough that occur in
other sets as well, and then its rarest shared shingles must meet another set's. Small sets
meet by fixed-size subsets: two linked sets have a common subset of the size that their
overlap must reach. Large sets meet in the inverted lists of their rarest shingles. The
boundary between them is the set size at which the subsets cost more than the lists.

Sets that meet, directly or through others, form a cluster. A cluster is compared exactly,
in blocks of bounded size, and reports only a spanning forest of its links. Sets that are
known to belong together are not compared again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.llm.components import connected_components
from packetflow.llm.text_arrays import mix, shingle_sets
from packetflow.session import discard, new_run_folder, store

#: A block of a cluster holds about this many sets at most, and this many hashes.
BLOCK_SETS = 1024
BLOCK_HASHES = 1_000_000
#: About so many sets of a cluster of several blocks are compared with all of its sets.
PIVOTS = 8
BROADCAST_IDS = 500_000
#: Sets above this size never enumerate subsets.
LARGEST_LIGHT = 20


def least_overlap(a: int, b: int, percent: int) -> int:
    """How many elements linked sets of these sizes share at least."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """Overlaps that a set of ``n`` may need with its possible partners."""
    return sorted({least_overlap(n, m, percent) for m in range(-(-percent * n // 100), 100 * n // percent + 1)})


def _sets(docs: DataFrame, size: int, percent: int, whole: bool) -> DataFrame:
    """(doc_id, n, content, tokens): a set's size, identity and smallest or all hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                sets = list(shingle_sets(part.column("text"), size))
                n = np.array([len(s) for s in sets], np.int64)
                content = np.array([mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] for s in sets], np.uint64).view(np.int64)
                kept = sets if whole else [s[:len(s) - -(-percent * len(s) // 100) + max(1, len(s) // 10)] for s in sets]
                flat = np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in kept])]).astype(np.int32)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n": n, "content": content, "tokens": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, "doc_id long, n long, content long, tokens array<long>")


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """Stored ids, marked for broadcast if they are few; otherwise the join shuffles."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _signatures(nodes: DataFrame, light: int, percent: int) -> DataFrame:
    """(content, signature): where sets that could be linked are sure to meet."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found = [], []
            for content, n, tokens in zip(*(batch.column(c).to_pylist() for c in ("content", "n", "shared")), strict=True):
                own = []
                if n <= light:
                    spread = mix(np.array(tokens, np.int64).view(np.uint64))
                    for k in subset_sizes(n, percent):
                        own += [int(mix(spread[list(c)].sum(keepdims=True) + np.uint64(k))[0]) for c in combinations(range(len(tokens)), k)]
                if 100 * n // percent > light:
                    own += [t % 2**64 for t in tokens[:max(0, len(tokens) - -(-percent * n // 100) + 1)]]
                owners += [content] * len(own)
                found += own
            yield pa.record_batch({"content": pa.array(owners, pa.int64()), "signature": pa.array(np.array(found, np.uint64).view(np.int64))})

    return nodes.mapInArrow(build, "content long, signature long")


def _boundary(nodes: DataFrame, percent: int) -> int:
    """The set size up to which subsets are cheaper than scanning inverted lists."""
    heavy = F.aggregate(F.slice("lengths", 1, F.greatest(F.lit(0), F.size("shared") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")), F.lit(0).cast("long"), lambda a, x: a + x)
    rows = nodes.where(F.col("n") <= LARGEST_LIGHT).groupBy("n", F.size("shared").alias("s")).agg(F.count("*").alias("sets"), F.sum(heavy).alias("scan")).collect()
    gain = np.zeros(LARGEST_LIGHT + 1)
    for r in rows:
        gain[r.n] += r.scan - r.sets * sum(comb(r.s, k) for k in subset_sizes(r.n, percent))
    return int(np.cumsum(gain).argmax())


def _linked(percent: int):
    """Compare the sets of two blocks (or of one) and give each its smallest partner."""

    def compare(rows: pa.Table) -> pa.Table:
        content, n = rows.column("content").to_numpy(), rows.column("n").to_numpy()
        sets = rows.column("tokens").combine_chunks()
        flat, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
        order = np.argsort(flat, kind="stable")
        new = np.concatenate([[True], flat[order][1:] != flat[order][:-1]])
        column = np.cumsum(new) - 1
        common = np.bincount(column)[column] > 1
        column, owner = (np.cumsum(new & common) - 1)[common], owner[order][common]
        shared = np.zeros((len(n), len(n)), np.float32)
        for first in range(0, int(column.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((len(n), 4096), np.float32)
            part[owner[a:b], column[a:b] - first] = 1
            shared += part @ part.T
        link = 100 * shared.astype(np.int64) >= percent * (n[:, None] + n[None, :] - shared.astype(np.int64))
        root = content.copy()
        while True:
            least = np.where(link, root[None, :], np.iinfo(np.int64).max).min(1)
            if (least >= root).all():
                break
            root = np.minimum(root, least)
        out = np.flatnonzero(root != content)
        return pa.table({"a": content[out], "b": root[out]})

    return compare


def _blocks(clusters: DataFrame) -> DataFrame:
    """Deal the sets of each cluster (node, root, n) to blocks of bounded size."""
    sizes = clusters.groupBy("root").agg(F.count("*").alias("sets"), F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_HASHES)).alias("blocks"))
    return clusters.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))


def _compare(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the sets that are placed together in (root, i, j)."""
    return sets.join(placed.withColumnRenamed("node", "content"), "content").groupBy("root", "i", "j").applyInArrow(_linked(percent), "a long, b long")


def group_similar(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link when the Jaccard similarity of their sets reaches ``percent`` in a
    hundred; ``component_id`` is the smallest doc_id that links lead to. Null, empty and
    blank texts have empty sets and link with nothing. Rows that repeat a doc_id keep a
    row each and belong together only if their texts do. Sets are of 64-bit hashes.
    The result is stored; the tables that led to it are deleted.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similar-sets")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return store(rows, folder, name)

    sketch = stored(_sets(docs, shingle, percent, whole=False), "sketch")

    # Sets whose smallest hashes mostly occur nowhere else cannot have a partner. The second
    # time, only sets that are left count.
    enough = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 10))
    left = sketch.where("n > 0")
    for i in range(2):
        posted = left.select("content", "n", F.explode("tokens").alias("token"))
        common = posted.groupBy("token").agg(F.min("content").alias("x"), F.max("content").alias("y")).where("x != y").select("token")
        possible = posted.join(common, "token").groupBy("content", "n").agg(F.count_distinct("token").alias("seen")).where(F.col("seen") >= enough)
        left = left.join(broadcast_if_few(stored(possible.select("content"), f"possible-{i}")), "content", "left_semi")
    chosen = stored(left.groupBy("content").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "chosen")
    texts = docs.select("doc_id", "text").join(broadcast_if_few(chosen), "doc_id", "left_semi")
    sets = stored(_sets(texts, shingle, percent, whole=True).select("content", "n", "tokens").where("n > 0").dropDuplicates(["content"]), "sets")

    # Shingles that several of these sets hold, rarest first.
    held = sets.select("content", "n", F.explode("tokens").alias("token"))
    lists = held.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = F.array_sort(F.collect_list(F.struct("sets", "token")))
    nodes = stored(held.join(lists, "token").groupBy("content", "n").agg(ranked.alias("r"))
                   .select("content", "n", F.col("r.token").alias("shared"), F.col("r.sets").alias("lengths")).where(F.size("shared") * 100 >= F.col("n") * percent), "nodes")
    met = stored(_signatures(nodes.select("content", "n", "shared"), _boundary(nodes, percent), percent), "signatures")
    first = met.groupBy("signature").agg(F.min("content").alias("b"))
    clusters = connected_components(met.join(first, "signature").select(F.col("content").alias("a"), "b"), folder, "meetings")
    clusters = stored(clusters.join(sets.select(F.col("content").alias("node"), "n"), "node"), "clusters")
    discard(spark, folder, "nodes", "meetings")

    # First each block of a cluster is compared within itself and with a few sets of the whole
    # cluster, which nearly always joins a group of copies. Only sets that still share a
    # signature with a set of another group can have further links.
    placed = stored(_blocks(clusters), "placed")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    spread = placed.where((F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("sets")) < PIVOTS)).withColumn("block", every).where("block != own")
    near = placed.select("node", "root", F.col("own").alias("i")).union(spread.select("node", "root", "block")).withColumn("j", F.col("i"))
    links = stored(_compare(sets, near, percent), "near-links")
    large = placed.where("blocks > 1").select(F.col("node").alias("content"), "root", "n")
    if not large.isEmpty():
        group = connected_components(links, folder, "near-groups").select(F.col("node").alias("content"), F.col("root").alias("group"))
        held = stored(met.join(large, "content").join(group, "content", "left").withColumn("group", F.coalesce("group", "content")), "held")
        mixed = held.groupBy("signature").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("signature")
        open_sets = stored(_blocks(held.join(mixed, "signature").select(F.col("content").alias("node"), "root", "n").distinct()), "open")
        paired = open_sets.withColumn("other", every).select("node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        links = links.union(stored(_compare(sets, paired, percent), "far-links"))
    joined = connected_components(links, folder, "links")

    # Every set, its own root where nothing links it.
    owner = F.when(F.col("n") > 0, F.coalesce("root", "content"))
    rooted = sketch.select("doc_id", "n", "content").join(joined.withColumnRenamed("node", "content"), "content", "left").select("doc_id", "n", owner.alias("root"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.join(smallest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    groups = stored(groups, "groups")
    discard(spark, folder, "sketch", "possible-0", "possible-1", "chosen", "sets", "signatures", "clusters", "placed",
            "near-links", "near-groups", "held", "open", "far-links", "links")
    return groups


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups among all stored documents: four-word shingles, similarity 0.85."""
    return group_similar(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), 4, 85)
