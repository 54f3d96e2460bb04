"""Relational database reads, split over tasks.

A table, view or pushed-down query is read with a numeric or date
partition column cut into ``num_partitions`` ranges, so one executor never
pulls a whole table through a single connection.  Connection options
(URL, user, password, driver) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower_bound: str | int | None = None, upper_bound: str | int | None = None, num_partitions: int = 1,
              fetch_size: int = DEFAULT_FETCH_SIZE, **options: str) -> DataFrame:
    """Read ``table_or_query`` (a table name, or ``(SELECT ...) q``) over JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; filters and projections on the result are
    pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
            .option("upperBound", upper_bound).option("numPartitions", num_partitions)
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
