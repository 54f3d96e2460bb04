"""Labelled documents for classifiers, with a fixed fifth of all documents held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the documents that no classifier may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(features: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All labelled rows outside the held-out part, with their label as ``label``."""
    known = labels.filter(~held_out(F.col("doc_id")) & F.col(label).isNotNull()).select(
        F.col("doc_id").alias("_labelled"), F.col(label).cast("double").alias("label"))
    return features.join(known, F.col("doc_id") == F.col("_labelled")).drop("_labelled")
