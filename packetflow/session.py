"""Spark session helpers.

The engine expects the session time zone to be UTC: capture times, log lines
and minute or hour buckets are all defined in UTC.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "packetflow", driver_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session configured the way the engine expects."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session, whose
    driver and tasks share one machine, may leave the setting out: it gets a fresh
    folder, recorded in the session so that later calls agree. Elsewhere a missing
    setting is an error, because each executor would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="packetflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


_run_folders: set[str] = set()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one job run."""
    folder = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    _run_folders.add(folder)
    return folder


def discard(spark: SparkSession, run_folder: str, *tables: str) -> None:
    """Delete intermediate tables of a run folder that this process made; all of it without names."""
    if run_folder not in _run_folders:
        raise ValueError(f"{run_folder} was not made by this run")
    for path in [os.path.join(run_folder, t) for t in tables] or [run_folder]:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


#: Deletes the shuffle files of a finished job at once, not when the driver next collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, run_folder: str, table: str) -> DataFrame:
    """Write an intermediate table to a run folder and read it back.

    The table replaces all that led to it, so the shuffle files behind it are deleted as
    soon as it is written. Jobs of many steps then hold the files of one step at a time.
    """
    spark = rows.sparkSession
    path = os.path.join(run_folder, table)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(rows.schema).parquet(path)
