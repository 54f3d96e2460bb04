"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after learned rotations, which spread the
variance evenly over the bits.  Codes are cut into substrings, and every
substring is indexed.  Two codes within a Hamming radius agree on some substring
up to the radius divided by the number of substrings, so looking up the close
values of each substring finds every code within the radius.  Those are ranked
by the exact distance of the vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.llm.vectors import CHUNK, best, first_k, pack, search_blocks, unpack, usable_vectors
from refundline.operators.lineage import materialize
from refundline.sources.tables import read_table

# Rows that rotations and radius are learned from, bits of a code at least, and
# the share of true neighbours in the sample that the radius takes in.
SAMPLE, CODE_BITS, COVER = 4096, 256, 0.98
_ONES = np.bitwise_count(np.arange(256, dtype=np.uint8))


class Coder:
    """Learned rotations; a code's substrings are its bytes."""

    def __init__(self, sample: np.ndarray, steps: int = 20, seed: int = 3):
        rng, length = np.random.default_rng(seed), sample.shape[1]
        self.mean = sample.mean(0)
        centered = sample - self.mean
        self.rotations = []
        for _ in range(-(-CODE_BITS // length)):
            turn = np.linalg.qr(rng.standard_normal((length, length)))[0]
            for _ in range(steps):  # Turn towards the nearest corners of the cube, again and again.
                left, _, right = np.linalg.svd(centered.T @ np.sign(centered @ turn))
                turn = left @ right
            self.rotations.append(turn)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        centered = vectors - self.mean
        return np.packbits(np.concatenate([centered @ t > 0 for t in self.rotations], axis=1), axis=1)


def learn_radius(coder: Coder, sample: np.ndarray, k: int, queries: int = 200) -> int:
    """The Hamming radius that takes in ``COVER`` of the sample's true neighbours."""
    codes, found = coder.codes(sample), []
    for i in range(min(queries, len(sample))):
        distance = ((sample - sample[i]) ** 2).sum(1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        found.append(np.bitwise_count(codes[near] ^ codes[i]).sum(1))
    return int(np.ceil(np.quantile(np.concatenate(found), COVER))) if len(sample) > 1 else codes.shape[1] * 8


class SubstringIndex:
    """For each substring of a chunk's codes, its rows by value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.counts = [np.bincount(column, minlength=256) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in ``radius`` bits at most."""
        each, rest = divmod(radius, len(code))
        found = np.zeros(len(self.codes), bool)
        for i, (rows, counts) in enumerate(zip(self.rows, self.counts)):
            # If the first rest + 1 substrings all differ more than ``each``, the others can't all differ as much.
            close = _ONES[np.arange(256, dtype=np.uint8) ^ code[i]] <= (each if i <= rest else each - 1)
            found[rows[np.repeat(close, counts)]] = True
        candidates = np.flatnonzero(found)
        return candidates[np.bitwise_count(self.codes[candidates] ^ code).sum(1) <= radius]


def nearest_vectors(queries: DataFrame, data: DataFrame, length: int, k: int) -> DataFrame:
    """Each query's ``k`` nearest other rows found: query_id, rank, vec_id, score (Euclidean distance).

    Both sides have id and vector.  Queries that find fewer than ``k`` rows
    within the radius are searched again with one that takes in every code.
    """
    # A bounded number of rows, spread by hash.
    rows = data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    if not rows.num_rows:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
    coder = Coder(sample)
    radius = learn_radius(coder, sample, k)
    parts = max(1, -(-data.count() // (8 * CHUNK)))

    def everywhere(vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        return ((part, np.ones(len(vectors), bool)) for part in range(parts))

    def somewhere(vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        yield zlib.crc32(vectors[0].tobytes()) % parts, np.ones(len(vectors), bool)

    def search(wanted: DataFrame, radius: int) -> DataFrame:
        def solve(query_ids: bytes, query_vectors: bytes, ids: bytes, vectors: bytes) -> Iterator[tuple]:
            id_, vector = unpack(ids, vectors, length)
            query_id, query = unpack(query_ids, query_vectors, length)
            index = SubstringIndex(coder.codes(vector))
            for own, one, code in zip(query_id, query, coder.codes(query)):
                near = index.within(code, radius)
                near = near[id_[near] != own]
                yield own, *first_k(id_[near], np.sqrt(((vector[near] - one) ** 2).sum(1)), k)

        return best(search_blocks(pack(wanted, length, everywhere), pack(data, length, somewhere), solve, "double"), k, largest=False)

    found = materialize(search(queries, radius))
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(queries.join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    again = search(short, len(coder.rotations) * length)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(again)


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest found neighbours of every hundredth embedding."""
    rows, length = usable_vectors(read_table(spark, tables_dir, "embeddings"), zero_too=False)
    return nearest_vectors(rows.filter("id % 100 = 0"), rows, length, k=10)
