"""Stored intermediate tables leave no shuffle files behind."""

import time
from pathlib import Path

from waypoint.sources.tables import SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).rglob("shuffle_*")}


def test_shuffle_files_go_once_the_table_is_written(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = stored(spark.range(1000).repartition(7), "numbers")
    until = time.time() + 10  # Spark removes them in the background
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
