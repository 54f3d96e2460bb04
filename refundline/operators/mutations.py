"""Table mutations as pure functions from the current table and a change set to the next table.

Instead of issuing one UPDATE or DELETE per row, each mutation is a join
plan over whole tables; the caller persists the result with a sink
(``refundline.sinks``).  Keys are matched with ordinary equality, so a NULL
key matches nothing, as in SQL.  Change sets are reduced to one row per key
with a grouped ``max`` (combined map-side), so a key repeated in the
changes never multiplies target rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundline.operators.relational import bounded_broadcast


def _one_per_key(changes: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_new"))


def update_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  audit: dict[str, Column] | None = None) -> DataFrame:
    """Rows of ``target`` whose key appears in ``changes`` take the changes' other columns.

    ``audit`` adds columns set only on updated rows (e.g. update user and
    time).  Rows without a change pass through unchanged, and the column
    order of ``target`` is kept.  When a key has several change rows, the
    greatest (as a struct, column by column) wins.
    """
    cols = [c for c in changes.columns if c not in keys]
    new = bounded_broadcast(_one_per_key(changes, keys, cols))
    joined = target.join(new, list(keys), "left")
    hit = F.col("_new").isNotNull()
    audit = audit or {}
    out = []
    for c in target.columns:
        if c in cols:
            out.append(F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c))
        elif c in audit:
            out.append(F.when(hit, audit[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def set_once(target: DataFrame, keys_df: DataFrame, keys: Sequence[str], col: str, value: Column) -> DataFrame:
    """Set ``col`` to ``value`` on rows whose key is in ``keys_df``, never overwriting a value already set."""
    hits = keys_df.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(bounded_broadcast(hits), list(keys), "left")
    return joined.select(*[
        F.when(F.col("_hit") & F.col(c).isNull(), value).otherwise(F.col(c)).alias(c) if c == col else F.col(c)
        for c in target.columns
    ])


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` plus the rows whose key it does not hold yet (one row per new key, the greatest)."""
    others = [c for c in target.columns if c not in keys]
    fresh = _one_per_key(rows.select(*target.columns), keys, others).select(*keys, *[F.col(f"_new.{c}").alias(c) for c in others])
    fresh = fresh.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def delete_by_key(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` without the rows whose key is in ``keys_df``."""
    return target.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")


def replace_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every row of each key in ``rows``, then insert ``rows``: a scoped replace."""
    return delete_by_key(target, rows, keys).unionByName(rows.select(*target.columns))
