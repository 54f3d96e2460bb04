"""Intermediate results written once."""

import time

from pyspark.sql import functions as F

from refundline.operators.lineage import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
    return {f for f in files if "shuffle_" in f}


def test_written_copies_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counted = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert counted.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
