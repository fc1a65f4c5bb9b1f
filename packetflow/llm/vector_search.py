"""Exact nearest vectors by inner product, with one KD-tree per shard.

Vectors are spread over shards. In a shard, a tree splits them at the median of the widest
component, and every node keeps the tight box around its vectors, which bounds the inner
product that any of them can reach with a query. A query visits nodes by falling bound and
stops when no bound reaches its k-th best score. Each query searches one shard first; the
score of its k-th hit there goes along to all other shards, so most of them cut early.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packetflow.session import new_run_folder

SHARD_ROWS = 16_384
QUERY_BLOCK = 4_096
LEAF_ROWS = 256
#: Products of whole numbers are exact in doubles while their sums stay below this.
_EXACT = 2.0**53


class BoxTree:
    """A KD-tree over the rows of a matrix whose leaves are runs of rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF_ROWS):
        order = np.arange(len(points))
        low, high, self.spans, self.children = [], [], [], []
        todo = [(0, len(points), -1)]
        while todo:
            a, b, parent = todo.pop()
            rows = order[a:b]
            low.append(points[rows].min(0))
            high.append(points[rows].max(0))
            self.spans.append((a, b))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(len(low) - 1)
            if b - a > leaf:
                middle, axis = (b - a) // 2, int((high[-1] - low[-1]).argmax())
                order[a:b] = rows[np.argpartition(points[rows, axis], middle)]
                todo += [(a, a + middle, len(low) - 1), (a + middle, b, len(low) - 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.points = ids[order], points[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and scores of its best k others that score at least ``reach``."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for own, query, least, bound in zip(query_ids, queries, reach, bounds, strict=True):
            ids, scores = self.ids[:0], self.points[:0, 0]
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= least:
                node = heapq.heappop(heap)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(heap, (-bound[child], child))
                    continue
                a, b = self.spans[node]
                new = self.points[a:b] @ query
                good = np.flatnonzero((new >= least) & (self.ids[a:b] != own))
                if len(good):
                    ids, scores = np.append(ids, self.ids[a:b][good]), np.append(scores, new[good])
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    if len(ids) == k:
                        least = max(least, scores[-1])
            found.append((ids, scores))
        return found


def _search_shard(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            matrix = lambda t: np.stack(t.column("vector").to_numpy())
            points, asked = matrix(vectors), matrix(queries)
            largest = max(np.abs(points).max(initial=0), 1) * max(np.abs(asked).max(initial=0), 1) * max(points.shape[1], 1)
            kind, least = (np.float64, -np.inf) if largest < _EXACT else (np.int64, np.iinfo(np.int64).min)
            reach = queries.column("reach").to_pylist()
            tree = BoxTree(vectors.column("vec_id").to_numpy(), points.astype(kind))
            own = queries.column("vec_id").to_numpy()
            hits = tree.search(own, asked.astype(kind), np.array([least if r is None else r for r in reach], kind), k)
            for query, (ids, scores) in zip(own, hits, strict=True):
                out["query_id"] += [query] * len(ids)
                out["vec_id"] += ids.tolist()
                out["score"] += [int(s) for s in scores]
        return pa.table({name: pa.array(x, pa.int64()) for name, x in out.items()})

    return search


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows without an id, or whose vector is null, empty or holds a null or non-finite
    component, take no part. Rows that repeat an id count once, by their smallest vector.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"))
            .where("vec_id is not null and size(e) > 0").where(~F.exists("e", bad))
            .groupBy("vec_id").agg(F.min("e").alias("e"))
            .select("vec_id", F.transform("e", lambda x: F.floor(x * scale)).alias("vector")))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner product.

    ``vectors`` has (vec_id, vector of whole numbers); scores must fit a long. Only vectors
    of the query's length are compared. Ties go to the smaller vec_id. Returns query_id,
    rank (from 1), vec_id and score; a query without any partner has no row.
    """
    spark = vectors.sparkSession
    path = os.path.join(new_run_folder(spark, "vectors"), "whole")
    vectors.write.parquet(path)
    rows = spark.read.parquet(path)
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-rows.where(is_query).count() // QUERY_BLOCK))
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks))
    stored = rows.select("vec_id", "vector", shard.alias("shard"), F.size("vector").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = spark.read.parquet(path).where(is_query).select("vec_id", "vector", shard.alias("home"), F.size("vector").alias("n"), block.cast("int").alias("block"))
    keys, schema = ("n", "shard", "block"), "query_id long, vec_id long, score long"

    def run(queries: DataFrame) -> DataFrame:
        return stored.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_search_shard(k), schema)

    first = run(asked.select("vec_id", "vector", "n", "block", F.col("home").alias("shard"), F.lit(None).cast("long").alias("reach"))).checkpoint()
    reach = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("reach"))
    others = asked.join(reach, "vec_id", "left").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(run(others.where("shard != home"))).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth stored embedding among all others."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return top_matches(whole_vectors(vectors), F.col("vec_id") % 50 == 0)
