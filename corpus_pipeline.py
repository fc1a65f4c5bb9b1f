"""Documents to training tokens: filter, deduplicate, decontaminate and encode.

``run`` applies the stages in order. Each stage works on all that the one before it kept,
and its result is written as Parquet below the shared checkpoint folder and read again, so a
lost executor costs no more than a part of one stage. A stage's table is deleted once the next
stage has written its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.llm import decontamination, line_dedup, pieces, quality, similar_sets
from packetflow.session import discard, new_run_folder, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model of the stored quality labels rejects."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return quality.accept_documents(docs, quality.train_quality_model(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share, except in the last of them."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near copies, and one of repeated rows."""
    groups = similar_sets.group_similar(docs)
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min(F.col("component_id") != F.col("doc_id")).alias("copy"))
    copies = similar_sets.broadcast_if_few(ids.where("copy").select("doc_id"))
    repeated = similar_sets.broadcast_if_few(ids.where("rows > 1 and not copy").select("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").union(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the stored benchmark."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    leaks = decontamination.find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, the byte span of each, and the decoded text."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, data_dir), folder, str(i))
        if i:
            discard(spark, folder, str(i - 1))
    return docs
