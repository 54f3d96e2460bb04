"""Exact largest inner products by a Voronoi join.

Queries and data are grouped around pivots.  From summaries of the data, every
query group gets a score that each of its queries is sure to reach with k
vectors.  A vector is sent to a group only if the group's bounds allow it a
score as high as that, so each group is solved on its own and exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.llm.vectors import best, first_k, matrix, pack, search_blocks, unpack, usable_vectors
from refundline.sources.tables import read_table

PIVOTS = 16
# Relative room for rounding in the bounds; the scores themselves are whole numbers.
SLACK = 1e-9


def top_products(queries: DataFrame, data: DataFrame, length: int, k: int, pivots: int = PIVOTS) -> DataFrame:
    """Each query's ``k`` largest inner products with other rows: query_id, rank, vec_id, score.

    Both sides have id and vector, whole numbers as doubles.  A row whose id is
    the query's own is no candidate.  With fewer candidates than ``k``, all are returned.
    """
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    centers = np.array([r["vector"] for r in chosen]).reshape(-1, length)
    if not len(centers):
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def nearest(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = (centers**2).sum(1) - 2 * vectors @ centers.T
        cell = squares.argmin(1)
        return cell, np.linalg.norm(vectors - centers[cell], axis=1)

    def radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distance = nearest(matrix(batch, length)[1])
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(distance)], ["cell", "radius"])

    # The distance of each group's farthest query from its pivot.
    spread = np.full(len(centers), -1.0)
    for row in queries.mapInArrow(radii, "cell long, radius double").groupBy("cell").agg(F.max("radius").alias("radius")).collect():
        spread[row["cell"]] = row["radius"] * (1 + SLACK) + SLACK
    groups = np.flatnonzero(spread >= 0)

    def margins(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that any query of each group can have with each vector."""
        middle = vectors @ centers[groups].T
        reach = np.linalg.norm(vectors, axis=1)[:, None] * spread[groups]
        room = SLACK * (np.abs(middle) + reach + 1)
        return middle - reach - room, middle + reach + room

    def sure_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((0, len(groups)), -np.inf)
        for batch in batches:
            top = np.sort(np.concatenate((top, margins(matrix(batch, length)[1])[0])), axis=0)[-(k + 1) :]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.tile(np.arange(len(groups)), len(top))), pa.array(top.ravel())], ["place", "low"])

    # One vector more than k, since one may be the query itself.
    low = data.mapInArrow(sure_scores, "place long, low double").groupBy("place").agg(
        F.get(F.sort_array(F.collect_list("low"), asc=False), F.lit(k)).alias("low")).collect()
    reached = np.full(len(groups), -np.inf)
    for row in low:
        if row["low"] is not None:
            reached[row["place"]] = row["low"]

    def of_queries(vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        cell = nearest(vectors)[0]
        return ((int(g), cell == g) for g in np.unique(cell))

    def of_data(vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        needed = margins(vectors)[1] >= reached
        return ((int(g), needed[:, i]) for i, g in enumerate(groups))

    def solve(query_ids: bytes, query_vectors: bytes, ids: bytes, vectors: bytes) -> Iterator[tuple]:
        query_id, query = unpack(query_ids, query_vectors, length)
        id_, vector = unpack(ids, vectors, length)
        for start in range(0, len(query), 256):
            scores = query[start : start + 256] @ vector.T
            for own, row in zip(query_id[start : start + 256], scores):
                other = id_ != own
                found, score = first_k(id_[other], -row[other], k)
                yield own, found, (-score).astype(np.int64)

    found = search_blocks(pack(queries, length, of_queries), pack(data, length, of_data), solve, "long")
    return best(found, k, largest=True)


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product of components in 256ths."""
    rows, length = usable_vectors(read_table(spark, tables_dir, "embeddings"), zero_too=True)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return top_products(rows.filter("id % 50 = 0"), rows, length, k=5)
