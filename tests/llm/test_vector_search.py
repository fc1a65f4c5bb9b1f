import os

import numpy as np
from pyspark.sql import functions as F

from packetflow.llm.vector_search import embedding_neighbours, top_matches, whole_vectors


def by_hand(rows, k=5, every=50):
    out = []
    for q, x in rows.items():
        if q % every == 0:
            scores = sorted((-int(np.dot(x, y)), i) for i, y in rows.items() if i != q and len(y) == len(x))[:k]
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_stored_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(np.int64) for r in rows}
    assert sorted(map(tuple, embedding_neighbours(spark, folder).collect())) == by_hand(vectors)


def test_shards_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=4).round(1).tolist()) for i in range(1500)]
    rows += [(2000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(700)]
    same = {i: np.floor(256 * np.array(x)).astype(np.int64) for i, x in rows}
    odd = [(3000, None), (3050, [1.0, None, 1.0, 1.0]), (3100, [float("nan")] * 4), (3150, [float("inf")] * 4), (3200, []), (None, [1.0] * 4), (3250, [9.0]), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    same[3250] = np.array([2304])
    found = top_matches(whole_vectors(frame), F.col("vec_id") % 50 == 0, shard_rows=500)
    assert sorted(map(tuple, found.collect())) == by_hand(same)


def test_large_components_and_empty_tables(spark):
    rows = [(0, [3e6, 1.0]), (1, [3e6, 2.0]), (2, [3e6, 3.0]), (3, [-3e6, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_matches(whole_vectors(frame), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, (768 * 10**6) ** 2 + 3 * 65536), (1, (768 * 10**6) ** 2 + 2 * 65536), (3, -(768 * 10**6) ** 2)]
    assert top_matches(whole_vectors(frame.limit(0)), F.col("vec_id") == 0).count() == 0
