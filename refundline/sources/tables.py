"""Stored tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from refundline.session import apply_job_settings


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).claim``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        apply_job_settings(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]
