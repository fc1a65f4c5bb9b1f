r"""Removal of lines that many documents share.

A store of line keys grows batch by batch as levelled sorted runs: each run is a table of
(key, documents, last document) sorted by key, and whenever a level holds ``fanout`` runs
they are merged into one run of the next level. Batches arrive from the highest document
ids to the lowest, so the first run that holds a key already names the document that keeps
it, and a key that enough documents have shown is settled. A new batch is anti-joined with
the settled keys of the runs and adds only its other keys, so the most common lines stop
costing anything after the first batches.

A line's key is the line without white space ``[\x20\x09-\x0D]`` at both ends and with A-Z
lower-cased. Null texts count as empty, rows that repeat a doc_id count as one document
and are all treated alike, and a null doc_id comes before every other.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.session import new_run_folder

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
BATCHES = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BEFORE_ALL = -(2**63)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), _UPPER, _LOWER)


def key_hash(line: Column) -> Column:
    """16 bytes for a line that is long enough, else null."""
    key = line_key(line)
    return F.when(F.length(key) >= MIN_LENGTH, F.unhex(F.md5(key)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs of line keys in levels, kept as Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, fanout: int = 2):
        self.spark, self.folder, self.min_documents, self.fanout = spark, folder, min_documents, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame) -> str:
        path = os.path.join(self.folder, f"run-{self.written}")
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        return path

    def keys(self) -> DataFrame | None:
        """What all runs say of each key: number of documents and the last of them."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths) if paths else None

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.parquet(*paths)
        return runs if len(paths) == 1 else runs.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))

    def settled(self) -> DataFrame | None:
        keys = self.keys()
        return None if keys is None else keys.where(F.col("documents") >= self.min_documents)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (key, doc_id) whose documents all come before those added so far."""
        known = self.settled()
        if known is not None:
            lines = lines.join(known.select("key"), "key", "left_anti")
        run = lines.distinct().groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        path, level = self._write(run), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(path)
            if len(self.levels[level]) < self.fanout:
                return
            path = self._write(self._merged(self.levels[level]))
            self.levels[level] = []
            level += 1


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Drop lines of 40 code points or more whose key at least ``min_documents`` documents hold.

    Only the document with the largest doc_id keeps them. Returns the documents with all
    their columns, ``text`` replaced, and two counts: ``n_lines`` before and ``n_dropped``.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "line-runs")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_BEFORE_ALL))
    keyed = docs.select(order.alias("doc_id"), F.explode(F.array_distinct(F.transform(_lines(F.col("text")), key_hash))).alias("key"))
    keyed.where("key is not null").write.parquet(os.path.join(folder, "lines"))
    lines = spark.read.parquet(os.path.join(folder, "lines"))

    cuts = lines.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts), reverse=True), None]
    runs = LineRuns(spark, folder, min_documents)
    for upper, lower in zip(bounds, bounds[1:], strict=False):
        batch = lines
        if upper is not None:
            batch = batch.where(F.col("doc_id") <= upper)
        if lower is not None:
            batch = batch.where(F.col("doc_id") > lower)
        runs.add(batch)

    gone = (lines.join(runs.settled(), "key").where(F.col("doc_id") < F.col("last_doc"))
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias("_gone")))
    split = _lines(F.col("text"))
    kept = F.when(F.col("_gone").isNull(), split).otherwise(
        F.filter(split, lambda x: ~F.coalesce(F.array_contains(F.col("_gone"), key_hash(x)), F.lit(False))))
    clash = [c for c in docs.columns if c in ("n_lines", "n_dropped")]
    return (docs.drop(*clash).join(gone, order == F.col("_doc"), "left")
            .withColumn("_kept", kept)
            .withColumn("n_lines", F.size(split).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn("text", F.array_join("_kept", "\n"))
            .drop("_doc", "_gone", "_kept"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored document: lines, dropped lines and the digest of what stays."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
