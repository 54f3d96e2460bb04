"""Encode texts into byte-level BPE tokens and back, exactly as the tiktoken library does.

A text is split into short pieces by a pattern, and each piece is encoded on its
own.  So each distinct piece of many texts is encoded once, all of them together:
their bytes lie in one long row of tokens, and an inverted index lists, for every
pair of neighbours that the vocabulary can join, the places where it stands.  The
joins are replayed in rank order over all pieces at once.  A join changes only the
pairs with its two neighbours, so nothing else is looked at again.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.llm.text import slices
from refundline.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# Memory for encoded pieces that a Python worker keeps for later texts, in bytes,
# and what one of them takes beside three times its length.
REMEMBERED_BYTES = 48 << 20
PIECE_BYTES = 200
# Bytes of texts that are split at once, and of new pieces that are encoded together.
TEXT_BYTES = 1 << 20
TOGETHER = 1 << 18
# Stands for "no token" and "no join"; greater than any rank.
NONE = 1 << 31


@lru_cache(maxsize=1)
def splitters() -> tuple[re.Pattern, re.Pattern]:
    """Patterns that split a text into pieces: one for texts within Unicode's first 65,536 characters, one for all.

    A piece is an English ending such as 's, or letters, digits or other signs
    with at most one space before them, or white space.  Which characters are
    letters and digits is asked of the tiktoken library, since that depends on
    the Unicode version it was built with.  Character classes within the first
    65,536 characters are several times faster.
    """
    import tiktoken

    def members(kind: str, characters: str) -> str:
        found = tiktoken.Encoding("members", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        runs: list[list[int]] = []
        for c in map(ord, bytes(found.encode_ordinary(characters)).decode()):
            if runs and runs[-1][1] == c - 1:
                runs[-1][1] = c
            else:
                runs.append([c, c])
        return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in runs)

    def pattern(last: int) -> re.Pattern:
        characters = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)
        letter, digit, space = (members(kind, characters) for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
        return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
                          f"|[{space}]+(?![^{space}])|[{space}]+")

    return pattern(0xFFFF), pattern(0x10FFFF)


BEYOND = re.compile("[^\0-￿]")


def split_text(text: str) -> list[str]:
    basic, full = splitters()
    return (basic if text.isascii() or not BEYOND.search(text) else full).findall(text)


class ByteVocabulary:
    """Tokens with their ranks, which are their ids."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes((b,))] for b in range(256)])
        self.first_joins = np.array([[self.ranks.get(bytes((a, b)), NONE) for b in range(256)] for a in range(256)])
        # For each token: the tokens it can be joined with on either side, and the ranks of what they make.
        self.to_right: dict[int, dict[int, int]] = defaultdict(dict)
        self.to_left: dict[int, dict[int, int]] = defaultdict(dict)
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    self.to_right[left][right] = self.to_left[right][left] = rank
        self.table = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        self.known: dict[str, bytes] = {}
        self.held = 0

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece after all joins, lowest rank first and leftmost first in a piece."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        # One place for each byte, and a last one that stands for the borders between pieces.
        after, before = np.arange(1, len(data) + 2), np.arange(-1, len(data))
        after[ends - 1], before[ends] = -1, -1
        # The rank of joining each place with the next, and the places of each rank.
        joins = np.append(self.first_joins[data, np.append(data[1:], 0)], NONE)
        joins[ends - 1] = NONE
        order = np.argsort(joins, kind="stable")[: np.count_nonzero(joins != NONE)]
        ranks, starts = np.unique(joins[order], return_index=True)
        index = {rank: places.tolist() for rank, places in zip(ranks.tolist(), np.split(order, starts[1:]))}
        waiting, row = ranks.tolist(), [*self.single[data].tolist(), NONE]
        joins, after, before = joins.tolist(), after.tolist(), before.tolist()
        while waiting:
            rank = heappop(waiting)
            places = index.pop(rank)
            places.sort()
            with_next, with_last = self.to_right[rank].get, self.to_left[rank].get
            for i, at in enumerate(places):
                if joins[at] != rank:
                    continue
                right, left = after[at], before[at]
                after[at] = beyond = after[right]
                before[beyond] = at
                row[at], row[right], joins[right] = rank, NONE, NONE
                joins[at] = new = with_next(row[beyond], NONE)
                joins[left] = other = with_last(row[left], NONE)
                if new != NONE:
                    if new in index:
                        index[new].append(at)
                    else:
                        index[new] = [at]
                        heappush(waiting, new)
                if other != NONE:
                    if other in index:
                        index[other].append(left)
                    else:
                        index[other] = [left]
                        heappush(waiting, other)
                if new < rank or other < rank:
                    # The piece now has a join of lower rank, which comes first.
                    index[rank] = places[i + 1 :]
                    heappush(waiting, rank)
                    break
        ids = np.array(row[:-1])
        left = ids != NONE
        packed, cuts = ids[left].astype(np.int32).tobytes(), (4 * np.cumsum(left)[ends - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers."""
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        split = [split_text(t) for t in texts]
        new, size = [], 0
        for piece in set(chain.from_iterable(split)) - self.known.keys():
            data = piece.encode()
            self.held += PIECE_BYTES + 3 * len(data)
            if (rank := self.ranks.get(data)) is not None:
                self.known[piece] = np.int32(rank).tobytes()
                continue
            new.append((piece, data))
            size += len(data)
            if size > TOGETHER:
                self.learn(new)
                new, size = [], 0
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def learn(self, new: list[tuple[str, bytes]]) -> None:
        if new:
            self.known.update(zip((piece for piece, _ in new), self.replay([data for _, data in new])))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; NULL for no list and for an id outside the vocabulary."""
        flat = ids.flatten()
        known = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.table))), flat, None)
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.table.take(known)), b"")
        return pc.if_else(ids.is_valid(), joined, None)


@lru_cache(maxsize=1)
def shared_vocabulary(ranks_file: bytes) -> ByteVocabulary:
    """One vocabulary per Python worker, so later tasks find the pieces of earlier ones."""
    vocabulary = ByteVocabulary(ranks_file)
    # Its tables live as long as the worker; the garbage collector need not walk them again and again.
    gc.freeze()
    return vocabulary


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file (under 1 MB) of a tokenizer folder; TOKENIZER_DIR names the default folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def encode_texts(rows: DataFrame, ranks_file: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each row's whole text, without special tokens.

    A NULL or empty text has no ids.  A column already called ``ids_col`` is
    replaced.  Texts of any length are encoded whole; control strings in a text
    are ordinary text.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(ranks_file)
    columns = [c for c in rows.columns if c != ids_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(shipped.value)
        for batch in slices(batches, TEXT_BYTES):
            found = vocabulary.encode(t or "" for t in batch.column(text_col).to_pylist())
            ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), ids], [*columns, ids_col])

    schema = rows.select(*columns).withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return rows.select(*columns).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, ranks_file: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for; NULL ids or an id outside the vocabulary give NULL."""
    shipped = rows.sparkSession.sparkContext.broadcast(ranks_file)
    columns = [c for c in rows.columns if c != bytes_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(shipped.value)
        for batch in slices(batches):
            texts = vocabulary.decode(batch.column(ids_col))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), texts], [*columns, bytes_col])

    schema = rows.select(*columns).withColumn(bytes_col, F.lit(None).cast("binary")).schema
    return rows.select(*columns).mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the bytes that decoding them gives."""
    ranks_file = read_ranks()
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks_file)
    decoded = decode_ids(encoded.drop("text"), ranks_file)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
