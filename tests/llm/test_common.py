"""Intermediate tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from eventflow.llm.common import CLEAN_UP, saved


def test_shuffled_data_leaves_the_disk(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {file for folder in manager.localDirsString() for file in Path(folder).rglob("shuffle_*")}
    before = shuffled()
    counts = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffled() <= before
    assert spark.conf.get(CLEAN_UP, "false") == "false"
    assert counts.count() == 7
