"""Encode texts into vocabulary pieces and back, exactly as a SentencePiece model defines.

Texts are split into marked words: a run of spaces, written as marks, and the
characters up to the next space.  No piece reaches across such a border, so
each distinct word is encoded once.  The distinct words of a batch are sorted,
which lists the leaves of their trie in depth-first order: a word keeps the
forward scores of the prefix that it shares with the word before it, and only
its own last characters are scored.

Forward scores work as in Viterbi's algorithm: the best way to end at a
character is the best piece that ends there after the best way to end where it
starts.  A unigram model adds up piece scores.  A merge (BPE) model allows two
pieces side by side only if its merge rules would leave them apart; a word has
exactly one such path, which is the model's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.llm.text import slices
from refundline.sources.tables import read_table

MARK = "▁"
VOCABULARY = "piece_bpe_32k.model"
# Memory, in bytes, for the words that a Python worker remembers, and as much again for steps and pairs of pieces.
REMEMBERED_BYTES = 64 << 20
# About what one word, one step and one pair take.
WORD_BYTES, STEP_BYTES, PAIR_BYTES = 250, 400, 250
# Bytes of texts that are split into words at once.
TEXT_BYTES = 1 << 20
# What an unknown character costs in a unigram model, below its worst piece.
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A SentencePiece vocabulary, ready to encode sorted words and to decode ids."""

    def __init__(self, model: bytes, merges: bool = True):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.merges = merges
        self.texts = [sp.id_to_piece(i) for i in range(n)]
        self.byte_ids = {int(self.texts[i][3:-1], 16): i for i in range(n) if sp.is_byte(i)}
        special = set(self.byte_ids.values()) | {i for i in range(n) if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
        self.scores = {self.texts[i]: sp.get_score(i) for i in range(n) if i not in special}
        self.ids = {text: i for i, text in enumerate(self.texts) if text in self.scores}
        if any(MARK in text.lstrip(MARK) for text in self.scores):
            raise ValueError("the vocabulary has pieces that span words")
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.unknown_id = sp.unk_id()
        # A line end that no piece contains is a border too.
        ends = "" if any("\n" in text for text in self.scores) else "\n"
        self.words = re.compile(f" *[^ {ends}]+| +|{ends or ' '}").findall
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        # What each id adds to a text on its own; None for a byte of a longer character.
        alone = {i: text.replace(MARK, " ") for text, i in self.ids.items()} | {i: chr(b) for i, b in self.byte_of.items() if b < 128}
        self.plain = pa.array([alone.get(i, None if i in self.byte_of else "") for i in range(n)], pa.string())
        self.beginnings = {text[:i] for text in self.scores for i in range(len(text) + 1)}
        self.known: dict[str, tuple[int, ...]] = {}
        self.steps: dict[str, tuple[str, list]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.held = 0

    def make_room(self, size: int) -> None:
        """Count ``size`` more bytes for steps and pairs; forget all of them when they take too much."""
        self.held += size
        if self.held > REMEMBERED_BYTES:
            self.steps.clear()
            self.apart.clear()
            self.held = size

    def merged(self, text: str) -> list[str]:
        """Pieces left after joining the best-scored neighbours, leftmost first, as long as any can join."""
        parts = list(text)
        while True:
            joins = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joins:
                return parts
            i = min(joins)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        pair = (left, right)
        if (found := self.apart.get(pair)) is None:
            self.make_room(PAIR_BYTES)
            found = self.apart[pair] = self.merged(left + right) == [left, right]
        return found

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """A piece's id; for a character that is no piece, the ids of its bytes."""
        if (i := self.ids.get(piece)) is not None:
            return (i,)
        return tuple(self.byte_ids[b] for b in piece.encode()) if self.byte_ids else (self.unknown_id,)

    def step(self, read: str) -> tuple[str, list]:
        """The longest end of ``read`` that begins a piece, and the pieces that end there, longest first."""
        self.make_room(STEP_BYTES)
        tail = read
        while tail not in self.beginnings:
            tail = tail[1:]
        ends = [tail[i:] for i in range(len(tail)) if tail[i:] in self.scores]
        if read[-1] not in ends:
            ends.append(read[-1])
        found = self.steps[read] = tail, [(e, len(e), self.scores.get(e, self.unknown_score), self.piece_ids(e)) for e in ends]
        return found

    def encode_sorted(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Each word of a sorted sequence with its ids; words hold marks for spaces."""
        merges, steps, apart = self.merges, self.steps, self.apart
        # For each prefix length, of the best way to end there: its score, last
        # piece and ids, and the prefix's longest end that begins a piece.
        ways: list[tuple] = [(0.0, "", (), "")]
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del ways[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                read = ways[-1][3] + word[end - 1]
                tail, pieces = steps.get(read) or self.step(read)
                best = None
                for piece, length, score, ids in pieces:
                    way = ways[end - length]
                    if merges:
                        pair = (way[1], piece)
                        if length == end or (apart[pair] if pair in apart else self.stay_apart(*pair)):
                            best = (score, piece, way[2] + ids, tail)
                            break
                    elif best is None or way[0] + score > best[0]:
                        best = (way[0] + score, piece, way[2] + ids, tail)
                ways.append(best)
            before = word
            yield word, ways[-1][2]

    def encode(self, texts: Iterable[str]) -> list[list[str]]:
        """The texts' words; their ids are in ``known`` until the next call."""
        split = [self.words(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        new = set(chain.from_iterable(split)) - self.known.keys()
        if (len(self.known) + len(new)) * WORD_BYTES > REMEMBERED_BYTES:
            self.known = {w: self.known[w] for w in set(chain.from_iterable(split)) - new}
        marked = sorted(w.replace(" ", MARK) for w in new)
        self.known.update((w.replace(MARK, " "), ids) for w, ids in self.encode_sorted(marked))
        return split

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; malformed byte runs give replacement characters."""
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.plain.take(ids.flatten())), "")
        # Lists with a byte of a longer character have a NULL piece and are put together from bytes.
        texts = joined.to_pylist()
        for i in np.flatnonzero(joined.is_null()):
            parts = ((bytes([self.byte_of[k]]) if k in self.byte_of else self.plain[k].as_py().encode()) for k in ids[int(i)].as_py())
            texts[i] = b"".join(parts).decode(errors="replace")
        return pa.array([t[1:] if t[:1] == " " else t for t in texts], pa.string(), mask=np.asarray(ids.is_null()))


@lru_cache(maxsize=1)
def shared_model(model: bytes) -> PieceModel:
    """One model per Python worker, so later tasks find the words of earlier ones."""
    return PieceModel(model)


def read_model(folder: str | None = None) -> bytes:
    """The vocabulary file (a few MB) of a tokenizer folder; TOKENIZER_DIR names the default folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encode_texts(rows: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the ids of each row's whole text; a NULL or empty text has none."""
    shipped = rows.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in rows.columns if c != ids_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_model(shipped.value)
        for batch in slices(batches, TEXT_BYTES):
            texts = batch.column(text_col).to_pylist()
            split = coder.encode(t or "" for t in texts)
            found = [list(chain.from_iterable(map(coder.known.__getitem__, words))) for words in split]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), ids], [*columns, ids_col])

    schema = rows.select(*columns).withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return rows.select(*columns).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Add the text of each row's ids; NULL ids give NULL."""
    shipped = rows.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in rows.columns if c != text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_model(shipped.value)
        for batch in slices(batches):
            texts = coder.decode(batch.column(ids_col))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), texts], [*columns, text_col])

    schema = rows.select(*columns).withColumn(text_col, F.lit(None).cast("string")).schema
    return rows.select(*columns).mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back.

    A text that itself contains the mark character comes back with a space in
    its place, which is how the format defines it; it doesn't count as changed.
    """
    model = read_model()
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    decoded = decode_ids(encoded, model, text_col="restored")
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        (F.col("restored") == F.translate(F.coalesce("text", F.lit("")), MARK, " ")).alias("intact"),
    )
