"""Idempotent per-micro-batch outputs.

Each micro-batch writes its results under ``<root>/batch_id=<n>`` with
overwrite, so a batch that Spark replays after a failure replaces its own
earlier partial output instead of adding to it.  State a batch needs from
earlier batches (next sequence value, files and control numbers already
seen) is read from the batches with a smaller id only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(batch_path(root, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``; None when there are none yet."""
    if not _exists(spark, root):
        return None
    df = spark.read.option("basePath", root).parquet(root)
    if "batch_id" not in df.columns:
        return None
    return df.filter(F.col("batch_id") < batch_id).drop("batch_id")


def all_batches(spark: SparkSession, root: str) -> DataFrame | None:
    if not _exists(spark, root):
        return None
    return spark.read.parquet(root).drop("batch_id")


def newest_batch(spark: SparkSession, root: str) -> int | None:
    """The greatest id of a batch that was written to its end; None when there is none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    top = hadoop.Path(root)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(top):
        return None
    folders = (status.getPath() for status in files.listStatus(top))
    return max((int(f.getName().split("=")[1]) for f in folders
                if f.getName().startswith("batch_id=") and files.exists(hadoop.Path(f, "_SUCCESS"))), default=None)
