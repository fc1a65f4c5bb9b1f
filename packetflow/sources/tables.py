"""Readers for the stored tables the engine works on.

Every table lives as ``<data_dir>/<name>.parquet``. Readers select only the
columns a job needs so that Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_by_sensor(spark: SparkSession, path: str) -> DataFrame:
    """Read a table partitioned by ``sensor_id``; ids made of digits stay the text they were."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(StructType([
        StructField(f.name, StringType() if f.name == "sensor_id" else f.dataType) for f in found
    ])).parquet(path)


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured link-layer frames: sensor_id, seq, timestamp, link_type, frame."""
    return read_table(spark, data_dir, "frames").select(
        "sensor_id", "seq", "timestamp", "link_type", "frame")


def read_packet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets exported as text by other tools."""
    return read_table(spark, data_dir, "packet_records")


def read_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files as a binary-file listing gives them."""
    return read_table(spark, data_dir, "capture_files")
