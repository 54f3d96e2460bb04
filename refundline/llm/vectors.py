"""Vectors in packed chunks, which searches send to each other in blocks."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in one chunk at most.
CHUNK = 4096


def usable_vectors(vectors: DataFrame, zero_too: bool) -> tuple[DataFrame, int]:
    """Rows (id, vector) that can be compared, and the vectors' length.

    Vectors that are NULL or hold NULL or non-finite components are left out, as
    are those of another length than most, with a warning, and zero vectors unless ``zero_too``.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    if not zero_too:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", -F.col("length"))).alias("length"), F.sum("count") - F.max("count")).first()
    length = usual["length"] or 1
    if usual[1]:
        warnings.warn(f"{usual[1]} vectors are left out, since they have another length than {length}")
    return rows.filter(F.size("vector") == length), length


def matrix(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch of usable rows."""
    return batch.column("id").to_numpy(), batch.column("vector").flatten().to_numpy().reshape(-1, length)


def pack(rows: DataFrame, length: int, groups_of: Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Chunks (group, ids, vectors) as raw bytes; ``groups_of`` yields each group's number and row mask."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                ids, vectors = matrix(batch.slice(start, CHUNK), length)
                for group, chosen in groups_of(vectors):
                    if chosen.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([group], pa.int32()), pa.array([ids[chosen].tobytes()]), pa.array([vectors[chosen].tobytes()])],
                            ["group", "ids", "vectors"])

    return rows.mapInArrow(chunks, "group int, ids binary, vectors binary")


def unpack(ids: bytes, vectors: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, length)


def search_blocks(queries: DataFrame, data: DataFrame, solve: Callable, score_type: str) -> DataFrame:
    """Solve every query chunk against the data chunks of its group.

    ``solve`` takes the bytes of both and yields (query id, ids, scores) with
    each query's best of that block.  Returns query_id, vec_id and score.
    """
    blocks = queries.select("group", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")).join(data, "group")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = [batch.column(c)[i].as_py() for c in ("query_ids", "query_vectors", "ids", "vectors")]
                found = [f for f in solve(*block) if len(f[1])]
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found])),
                    ], ["query_id", "vec_id", "score"])

    return blocks.select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(
        run, f"query_id long, vec_id long, score {score_type}")


def best(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """Each query's ``k`` best rows with their rank from 1; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def first_k(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` lowest scores with their ids, ties to the smaller id."""
    if len(ids) > k:
        kept = scores <= np.partition(scores, k - 1)[k - 1]
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, scores))[:k]
    return ids[order], scores[order]
