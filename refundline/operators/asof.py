"""Values in force on a date: joins of dated rows to the latest earlier value, or to one valid on that date.

Rows are first reduced to their distinct keys and dates, which are few however many
rows one key has.  The value of each is found once, and comes back to the rows by an
ordinary equality join, which Spark can spread over tasks for a key with very many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _wanted(rows: DataFrame, key: str, at: str) -> DataFrame:
    return rows.select(key, at).filter(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct()


def latest_value(rows: DataFrame, values: DataFrame, key: str, at: str, since: str, value: str, newest: Sequence[str] = ()) -> DataFrame:
    """For each distinct (``key``, ``at``) of ``rows``: the value that started last, on or before ``at``.

    Of values that start on the same day, the greatest by ``newest``, then by
    value, counts.  Rows of ``values`` with a NULL key, start or value are left
    out.  Dates before a key's first value come with NULL.
    """
    known = values.filter(F.col(key).isNotNull() & F.col(since).isNotNull() & F.col(value).isNotNull())
    starts = known.groupBy(key, F.col(since).alias(at)).agg(F.max(F.struct(*newest, value)).alias("_newest"))
    starts = starts.select(key, at, F.col(f"_newest.{value}").alias(value), F.lit(False).alias("_asked"))
    asked = _wanted(rows, key, at).withColumns({value: F.lit(None).cast(values.schema[value].dataType), "_asked": F.lit(True)})
    until_here = Window.partitionBy(key).orderBy(at, "_asked")
    return starts.union(asked).withColumn(value, F.last(value, ignorenulls=True).over(until_here)).filter("_asked").drop("_asked")


def valid_value(rows: DataFrame, values: DataFrame, key: str, at: str, since: str, until: str, value: str,
                newest: Sequence[str] = ()) -> DataFrame:
    """For each distinct (``key``, ``at``) of ``rows``: the value valid from ``since`` to ``until``, both included.

    Of several, the one that started last, then the greatest by ``newest``,
    counts.  Dates without a valid value are left out.
    """
    ranges = values.select(F.col(key).alias("_key"), F.col(since).alias("_since"), F.col(until).alias("_until"),
                           *newest, F.col(value).alias("_value"))
    valid = (F.col(key) == F.col("_key")) & F.col(at).between(F.col("_since"), F.col("_until"))
    found = _wanted(rows, key, at).join(ranges, valid).groupBy(key, at).agg(F.max(F.struct("_since", *newest, "_value")).alias("_newest"))
    return found.select(key, at, F.col("_newest._value").alias(value))
