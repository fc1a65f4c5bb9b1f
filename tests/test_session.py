import os

import pytest
from pyspark.sql import functions as F

from packetflow.session import discard, new_run_folder, store

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_stored_tables_hold_their_rows_and_leave_the_settings(spark):
    before = spark.conf.get(CLEAN_UP, None)
    folder = new_run_folder(spark, "test")
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("total"))
    table = store(rows, folder, "a/b")
    expected = sorted((k, sum(range(k, 1000, 7))) for k in range(7))
    assert sorted(map(tuple, table.collect())) == expected
    assert sorted(map(tuple, rows.collect())) == expected  # computed again without its old shuffle files
    assert spark.conf.get(CLEAN_UP, None) == before
    assert store(rows.where("k > 7"), folder, "empty").isEmpty()
    discard(spark, folder, "a")
    assert os.listdir(folder) == ["empty"]


def test_only_own_folders_are_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        discard(spark, str(tmp_path))
    assert tmp_path.exists()
