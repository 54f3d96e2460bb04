"""Reproducible shuffled shards from a keyed permutation of row numbers.

Rows are numbered 0, 1, ... in key order.  A Feistel network permutes the
numbers; where its power-of-four domain is larger than the table, a number
that falls outside is permuted again until it falls inside (cycle walking), so
the result is a permutation of exactly the table's rows.  Position ``p`` of the
permutation is slot ``p // shards`` of shard ``p % shards``.  Nothing is stored
or sorted to shuffle: shard and slot of any row, and the row of any slot, are
computed from the row count and the key alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.llm.text import free_name, text_bytes
from refundline.operators.sequence import running_sums
from refundline.sources.tables import read_table

SHARDS = 40
ROUNDS = 8
SHUFFLE_KEY = 20240229
# Bytes that a stored document takes besides its text.
ROW_OVERHEAD = 16


def _scramble(half: np.ndarray, round_key: int) -> np.ndarray:
    """A 64-bit mix of one half with a round's key (the finalizer of splitmix64)."""
    x = half + np.uint64(round_key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_keys(key: int) -> list[int]:
    return [((key * 2 + 1) * (r + 1) * 0x9E3779B97F4A7C15) % 2**64 for r in range(ROUNDS)]


def _feistel(x: np.ndarray, half_bits: int, key: int, backwards: bool) -> np.ndarray:
    bits, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    left, right = x >> bits, x & mask
    if backwards:
        for k in reversed(_round_keys(key)):
            left, right = right ^ (_scramble(left, k) & mask), left
    else:
        for k in _round_keys(key):
            left, right = right, left ^ (_scramble(right, k) & mask)
    return (left << bits) | right


def permute(numbers: np.ndarray, n: int, key: int = SHUFFLE_KEY, backwards: bool = False) -> np.ndarray:
    """Where each row number of 0..n-1 goes in the shuffled order, or back again."""
    half_bits = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    out = _feistel(np.asarray(numbers, dtype=np.uint64), half_bits, key, backwards)
    while (outside := out >= np.uint64(n)).any():
        out[outside] = _feistel(out[outside], half_bits, key, backwards)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int = SHARDS, key: int = SHUFFLE_KEY) -> int:
    """The number of the row that lies in a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), n, key, backwards=True)[0])


def assign_shards(rows: DataFrame, order_cols: list[str], shards: int = SHARDS, key: int = SHUFFLE_KEY) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Columns already called so are replaced.
    Shard sizes differ by one row at most.  The result depends on the rows and
    the key only, not on how Spark holds them.  NULL keys sort first; rows equal
    in all of ``order_cols`` may take each other's places, so name every column
    that must stay put.  An empty table stays empty.
    """
    one, number, place = (free_name(rows, name) for name in ("one", "number", "place"))
    numbered = running_sums(rows.withColumn(one, F.lit(1)), order_cols, {number: one})
    n = rows.count()

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy() - 1, n, key))

    placed = numbered.withColumn(place, position(number))
    return placed.select(
        *[c for c in rows.columns if c.lower() not in ("shard", "slot")],
        (F.col(place) % shards).cast("int").alias("shard"),
        F.floor(F.col(place) / shards).cast("long").alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards of equal row counts."""
    text = text_bytes(F.col("text"))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(sized, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
