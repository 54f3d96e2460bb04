"""Joins, reductions and set operations shared by the jobs.

The reductions here are written as grouped aggregates (``max`` / ``min`` of a
struct, counts) rather than windows wherever the semantics allow, so Spark
combines partial results map-side and a hot key (one product, payee or
control number holding a large share of rows) never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension a job broadcasts without further thought, in rows and in
# estimated bytes; bigger inputs use a shuffle join and let adaptive execution
# decide at run time.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20
# Rows one generator call emits when counts are expanded back into rows.
EXPAND_CHUNK = 1 << 16

# Estimated in-memory bytes per value, by type; text is taken at a generous
# average since its length is not known before reading.
_FIXED_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.FloatType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}
_TEXT_BYTES = 48


def estimated_row_bytes(schema: T.DataType) -> int:
    """A rough upper estimate of one row's size from its schema."""
    if isinstance(schema, T.StructType):
        return 8 + sum(estimated_row_bytes(f.dataType) for f in schema.fields)
    if isinstance(schema, (T.ArrayType, T.MapType)):
        return 8 * _TEXT_BYTES
    return _FIXED_BYTES.get(type(schema), _TEXT_BYTES)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it is small enough.

    The limit is ``max_rows`` rows, lowered so that rows of the frame's
    estimated width stay within ``max_bytes``.  The check reads at most one
    row more than the limit.  A larger frame is returned unchanged, so the
    join falls back to a shuffle join (with adaptive skew-splitting) instead
    of shipping an unbounded table to every executor.
    """
    limit = max(1, min(max_rows, max_bytes // estimated_row_bytes(df.schema)))
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def expand_counts(df: DataFrame, count_col: str, index_col: str | None = None, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row holding a count ``c`` into ``c`` rows (optionally numbered 0..c-1).

    Large counts are first split into chunks, each chunk a separate row that
    Spark can move to another task, so one very frequent value never expands
    inside a single generator call.
    """
    c = F.col(count_col)
    chunked = df.filter(c > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / chunk).cast("long")))
    )
    out = chunked.withColumn(
        "_i",
        F.explode(F.sequence(F.col("_chunk") * chunk, F.least(c, (F.col("_chunk") + 1) * chunk) - 1)),
    )
    if index_col:
        out = out.withColumnRenamed("_i", index_col).drop("_chunk")
    else:
        out = out.drop("_chunk", "_i")
    return out


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str], newest: bool = True) -> DataFrame:
    """One row per key: the row greatest (or least) by ``order``, carrying ``payload``.

    Implemented as ``max``/``min`` of a struct so partial aggregation handles
    hot keys.  ``order`` expressions must encode the wanted NULL placement.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    agg = F.max if newest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys that occur more than once, with their counts (NULL keys left out)."""
    filtered = df
    for k in keys:
        filtered = filtered.filter(F.col(k).isNotNull())
    return filtered.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def keep_known(df: DataFrame, ref: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows whose key occurs in ``ref`` (semi join; NULL keys never match)."""
    right_key = right_key or left_key
    keys = ref.select(F.col(right_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return df.join(keys, F.col(left_key) == F.col("_k"), "left_semi")


def keep_unknown(df: DataFrame, ref: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """The complement of ``keep_known``, NULL keys included."""
    right_key = right_key or left_key
    keys = ref.select(F.col(right_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return df.join(keys, F.col(left_key) == F.col("_k"), "left_anti")


def forward_fill(df: DataFrame, value_col: str, partition: Sequence[str], order: Sequence[Column], out_col: str) -> DataFrame:
    """Fill a NULL from the nearest earlier non-NULL value in the same partition; leading NULLs stay."""
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col, F.last(F.col(value_col), ignorenulls=True).over(w))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, padding columns a frame lacks with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
