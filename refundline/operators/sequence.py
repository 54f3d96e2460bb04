"""Gap-free sequence numbers over a total order, without a single-task window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
leaves gaps.  Instead, rows are counted per order key and per range bucket of
the last order column; bucket offsets come from a running sum over the small
bucket table, key offsets from a running sum inside each bucket, and each row
gets its key's offset plus its rank among the rows sharing the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundline.operators.lineage import materialize
from refundline.operators.relational import expand_counts

# Width of one range bucket of the last order column.
BUCKET_WIDTH = 1 << 20


def _key_offsets(counts: DataFrame, order_cols: Sequence[str], start: int, bucket_width: int) -> DataFrame:
    """For each distinct order key with count ``_n``: its first number ``_first`` and ``_next``."""
    prefix, last = list(order_cols[:-1]), order_cols[-1]
    counts = counts.withColumn("_bucket", F.floor(F.col(last) / bucket_width))
    bucket_cols = prefix + ["_bucket"]
    buckets = counts.groupBy(*bucket_cols).agg(F.sum("_n").alias("_bucket_n"))
    everything = Window.orderBy(*[F.asc_nulls_first(c) for c in bucket_cols])
    buckets = buckets.select(
        *bucket_cols,
        (F.sum("_bucket_n").over(everything.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_bucket_n").over(Window.partitionBy()).alias("_total"),
    ).fillna(0, subset=["_before"])
    inside = Window.partitionBy(*bucket_cols).orderBy(F.asc_nulls_first(last)).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumnsRenamed({c: f"_at{i}" for i, c in enumerate(bucket_cols)})
    same = [F.col(c).eqNullSafe(F.col(f"_at{i}")) for i, c in enumerate(bucket_cols)]
    keyed = counts.join(buckets, same, "inner").select(
        *order_cols,
        "_n",
        (F.lit(start) + F.col("_before") + F.coalesce(F.sum("_n").over(inside), F.lit(0))).alias("_first"),
        (F.lit(start) + F.col("_total")).alias("_next"),
    )
    return keyed


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int,
    seq_col: str = "seq",
    next_col: str | None = "next_value",
    tie_order: Sequence[Column] = (),
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Number every row ``start, start+1, ...`` in ``order_cols`` order, with no gap or repeat.

    The last order column must be numeric (it is range-bucketed).  Rows that
    share an order key are ranked by ``tie_order`` (any order when empty).
    """
    counts = df.groupBy(*order_cols).agg(F.count(F.lit(1)).alias("_n"))
    keyed = _key_offsets(counts, order_cols, start, bucket_width)
    keyed = keyed.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(order_cols)], "_n", "_first", "_next")
    cond = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(order_cols)]
    joined = df.join(keyed, cond, "inner").drop(*[f"_key{i}" for i in range(len(order_cols))])
    rank_w = Window.partitionBy(*order_cols).orderBy(*(tie_order or [F.lit(1)]))
    out = joined.withColumn(
        seq_col,
        F.when(F.col("_n") == 1, F.col("_first")).otherwise(F.col("_first") + F.row_number().over(rank_w) - 1),
    )
    if next_col:
        out = out.withColumnRenamed("_next", next_col)
    return out.drop("_n", "_first", "_next")


def number_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int,
    seq_col: str = "seq",
    next_col: str | None = "next_value",
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Like ``number_rows`` when rows sharing an order key are interchangeable.

    Works on counts only: each distinct key is expanded back into as many
    rows as it had, numbered consecutively, so a key repeated millions of
    times never lands in one window partition.
    """
    counts = df.groupBy(*order_cols).agg(F.count(F.lit(1)).alias("_n"))
    keyed = _key_offsets(counts, order_cols, start, bucket_width)
    rows = expand_counts(keyed, "_n", index_col="_k")
    out = rows.withColumn(seq_col, F.col("_first") + F.col("_k"))
    if next_col:
        out = out.withColumnRenamed("_next", next_col)
    return out.drop("_n", "_first", "_k", "_next")


def number_within(
    df: DataFrame,
    partition: Sequence[str],
    order_keys: Sequence[Column],
    segments: Sequence[Column],
    out_col: str,
) -> DataFrame:
    """Row numbers from 1 inside each partition, in ``order_keys`` order, split over segments.

    ``segments`` are order-preserving prefixes of ``order_keys``.  Rows are
    counted per (partition, segment); a running sum over that small table
    gives each segment's offset, and a window inside each segment adds the
    local rank.  A partition holding most of the rows is thus numbered by many
    tasks, with the same result as one ordered ``row_number``.
    """
    seg_cols = [f"_nseg{i}" for i in range(len(segments))]
    key_cols = [f"_nord{i}" for i in range(len(order_keys))]
    staged = df.select("*", *[s.alias(n) for s, n in zip(segments, seg_cols)],
                       *[k.alias(n) for k, n in zip(order_keys, key_cols)])
    group = [*partition, *seg_cols]
    counts = staged.groupBy(*group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*partition).orderBy(*seg_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(group)],
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    cond = [staged[c].eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(group)]
    joined = staged.join(offsets, cond, "inner").drop(*[f"_o{i}" for i in range(len(group))])
    inner = Window.partitionBy(*group).orderBy(*key_cols)
    out = joined.withColumn(out_col, F.col("_offset") + F.row_number().over(inner))
    return out.drop("_offset", *seg_cols, *key_cols)


# How each kind of running value sums up the rows of one range, carries on over ranges, and joins both.
_TOTALS = {
    "sum": lambda value, order: F.sum(value),
    "min": lambda value, order: F.min(value),
    "last": lambda value, order: F.max_by(value, F.when(F.col(value).isNotNull(), order)),
}
_RUNNING = {"sum": F.sum, "min": F.min, "last": lambda value: F.last(value, ignorenulls=True)}
_JOINED = {
    "sum": lambda before, inside: F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0)),
    "min": lambda before, inside: F.least(before, inside),
    "last": lambda before, inside: F.coalesce(inside, before),
}


def running_values(
    df: DataFrame,
    order_cols: Sequence[str],
    values: dict[str, tuple[str, str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running values in ``order_cols`` order, within each group or over all rows.

    ``values`` maps each new column to a kind and the column it runs over:
    ``sum`` (NULL counts as 0), ``min``, or ``last``, the nearest value that is
    not NULL.  The row itself is included.  Rows are range-partitioned by group
    and order and written once with their partition number, so a group of any
    size is worked on by many tasks: a window inside each (group, partition)
    gives the local values, and what earlier partitions carry over comes from a
    table that has at most one row per group and partition.  Rows equal in every
    order column may take each other's values; NULL groups and keys sort first
    and keep their rows.
    """
    spread = df.withColumn("_spread", F.monotonically_increasing_id())
    ranged = spread.repartitionByRange(*[F.col(c) for c in (*group_cols, *order_cols)], "_spread").drop("_spread")
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()))
    cells, order = [*group_cols, "_range"], F.struct(*order_cols)
    totals = ranged.groupBy(*cells).agg(*[_TOTALS[kind](v, order).alias(f"_total_{k}") for k, (kind, v) in values.items()])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *[F.col(c).alias(f"_cell{i}") for i, c in enumerate(cells)],
        *[_RUNNING[kind](f"_total_{k}").over(earlier).alias(f"_before_{k}") for k, (kind, _) in values.items()],
    )
    same = [F.col(c).eqNullSafe(F.col(f"_cell{i}")) for i, c in enumerate(cells)]
    inside = Window.partitionBy(*cells).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(before, same, "left")
    return joined.select(
        *df.columns,
        *[_JOINED[kind](F.col(f"_before_{k}"), _RUNNING[kind](v).over(inside)).alias(k) for k, (kind, v) in values.items()],
    )


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sums: dict[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """``running_values`` for sums only: ``sums`` maps each new column to the numeric column it adds up."""
    return running_values(df, order_cols, {k: ("sum", v) for k, v in sums.items()}, group_cols)
