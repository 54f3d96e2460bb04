"""Writing a shared intermediate result once.

A plan that feeds one intermediate result into several branches (counts,
offsets and the rows themselves; a union and the partners missing from it)
otherwise recomputes it, scans and shuffles included, once per branch.
``materialize`` writes it once as a Parquet table below the session's
checkpoint folder (``spark.checkpoint.dir``, shared by the cluster) and
continues from the written copy.  Being columnar, the copy is read back only
for the columns each branch uses, with filters pushed into its scan.  It also
cuts lineage: a lost executor costs a re-read of the written copy, not a
recomputation from the sources.  The files that its shuffles left on the
executors' disks are removed as soon as the copy is written, since nothing reads
them again; Spark alone would keep them until its garbage collection.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from refundline.session import child_dir

# Folder below the checkpoint folder that holds materialized tables.
MATERIALIZED = "materialized"
# Whether Spark removes a query's shuffle files once the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that this process has written and not yet deleted.
_written: set[str] = set()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Raises an error when the session names no checkpoint folder: without one,
    each use of the frame would be computed anew, and rows that a run must
    agree on could differ between its outputs.
    """
    spark = df.sparkSession
    path = child_dir(spark, MATERIALIZED, uuid.uuid4().hex)
    with shuffles_removed(spark):
        df.write.parquet(path)
    _written.add(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*frames: DataFrame) -> None:
    """Delete the written copies behind ``frames``, which ``materialize`` returned in this process.

    Call it once nothing reads them any more, results not yet computed included.
    """
    for df in frames:
        for folder in {os.path.dirname(file) for file in df.inputFiles()}:
            made = next((path for path in _written if folder.endswith(path.split(":", 1)[-1])), None)
            if made:
                context = df.sparkSession.sparkContext
                path = context._jvm.org.apache.hadoop.fs.Path(made)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
                _written.remove(made)
