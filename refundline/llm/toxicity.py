"""Score toxicity after undoing disguised spelling.

Words written to slip past a filter ("1d10t", "i d i o t", "idiooot") are taken
as noisy copies of plain words.  Each character of a disguised word may stand
for several letters, or for none where it only separates or repeats.  Viterbi's
algorithm finds the likeliest letters through that lattice under a character
language model counted over all documents.  Spaced-out letters may hold several
words; known words tell where each ends.  Plain and restored words are then
scored with markers learned from labelled texts: words and word beginnings that
occur in toxic texts and hardly ever in others.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.llm.labels import held_out, training_rows
from refundline.llm.text import free_name, slices
from refundline.operators.lineage import materialize
from refundline.sources.tables import read_table

# Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
SEPARATORS = " .-_*"
# Natural-log costs of writing a letter as a sign, of a separator, and of repeating a letter.
SIGN_COST, SEPARATOR_COST, REPEAT_COST = 1.0, 0.5, 2.5
# The language model knows a to z, other letters, and everything else, in runs of four.
CLASSES, ORDER = 28, 4
OUTSIDE, OTHER = 0, 27
PREFIXES = (4, 5, 6)
# A marker occurs in this many toxic texts at least.  Its weight, the log ratio of its
# rates in toxic and other texts less so many standard errors, has this least value.
LEAST_TEXTS, ERRORS, LEAST_WEIGHT = 5, 2.0, 1.0
# Hashes by which copies among the labelled texts are found.
COPY_HASHES = 3
# Bits of the bitmap by which other texts are left out before the chosen ones are shuffled.
CHOSEN_BITS = 2**25
REMEMBERED = 200_000
# Words that help to part spaced-out letters: so many, besides markers, of this length at most.
FREQUENT_WORDS, LONGEST_WORD = 50_000, 24
TOXIC_SCORE = 0.5

# A word with a letter and a sign or digit, or with a letter three times.
DISGUISED = re.compile(r"^(?=.*[^\W\d_]).*[\d@$!|+*._-]|([^\W\d_])\1\1").search
# Quotes, brackets and the like may come before the first character, and punctuation after the last.
SPACED = re.compile(r"(?<!\S)[^\w\s]*\S(?:\s{1,2}\S){3,}[^\w\s]*(?!\S)").findall
# Only a text with two single characters in a row can hold such a run; most texts are ruled out fast.
SINGLES = re.compile(r"\s\S\s{1,2}\S\s").search
EDGES = " .,;:?\"'()[]{}<>#%&*=/\\~`^"


@lru_cache(maxsize=10_000)
def letter_class(c: str) -> int:
    if not c.isalpha():
        return OUTSIDE
    base = unicodedata.normalize("NFD", c.lower())[0]
    return ord(base) - 96 if "a" <= base <= "z" else OTHER


CLASS_OF_BYTE = np.array([letter_class(chr(b)) for b in range(256)], np.int64)


def count_letters(documents: DataFrame) -> np.ndarray:
    """How often each run of four character classes occurs in all texts together.

    The table has 28 to the power of 4 cells whatever the corpus holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**ORDER, np.int64)
        for batch in slices(batches):
            text = "   ".join(t for t in batch.column(0).to_pylist() if t)
            # Characters beyond Latin-1 count as other letters.
            classes = CLASS_OF_BYTE[np.frombuffer(text.encode("latin-1", "replace").replace(b"?", b"\xdf"), np.uint8)]
            if len(classes) >= ORDER:
                runs = classes[: 1 - ORDER]
                for i in range(1, ORDER):
                    runs = runs * CLASSES + classes[i : len(classes) - ORDER + 1 + i]
                total += np.bincount(runs, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counted = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found, table = counted.toArrow(), np.zeros(CLASSES**ORDER)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Cost (negative log probability) of a class after the three before it, smoothed by shorter runs."""
    shape = (CLASSES,) * ORDER
    chance = np.full(CLASSES, 1 / CLASSES)
    for length in range(1, ORDER + 1):
        seen = counts.reshape(shape).sum(axis=tuple(range(ORDER - length)))
        chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
    return -np.log(chance).astype(np.float32)


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised lower-case word."""
    # For each run of the last three classes: cost, letters so far and the last letter's own sign.
    paths = {(OUTSIDE,) * (ORDER - 1): (0.0, None)}
    before, after = "", costs.data
    for c in word:
        options = [(letter, SIGN_COST) for letter in STANDS_FOR.get(c, "")] or ([(c, 0.0)] if c not in SEPARATORS else [])
        following: dict = {}
        for context, (cost, path) in paths.items():
            ways = []
            if c in SEPARATORS or (before == c and path):
                ways.append((context, cost + (SEPARATOR_COST if c in SEPARATORS else REPEAT_COST), path))
            for letter, price in options:
                k = letter_class(letter)
                ways.append(((*context[1:], k), cost + price + after[(*context, k)], (letter, path)))
            for state, total, way in ways:
                if state not in following or total < following[state][0]:
                    following[state] = (total, way)
        paths = following
        if c not in SEPARATORS:
            before = c
    path = min((cost + after[(*context, OUTSIDE)], i, path) for i, (context, (cost, path)) in enumerate(paths.items()))[2]
    letters = []
    while path:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters))


def part_words(letters: str, word_costs: dict[str, float]) -> list[str]:
    """The likeliest words that make up ``letters``, by the costs of known words.

    An unknown word costs more than any known one, and more with each letter.
    """
    unknown = max(word_costs.values(), default=0.0)
    best, begins = [0.0], [0]
    for end in range(1, len(letters) + 1):
        ways = ((best[begin] + word_costs.get(letters[begin:end], unknown + math.log(10) * (end - begin)), begin)
                for begin in range(max(0, end - LONGEST_WORD), end))
        cost, begin = min(ways)
        best.append(cost)
        begins.append(begin)
    words, end = [], len(letters)
    while end:
        words.append(letters[begins[end] : end])
        end = begins[end]
    return words[::-1]


def marker_names(word: str) -> list[str]:
    """The word itself and its beginnings, which a marker may name."""
    return [word, *(f"{word[:n]}~" for n in PREFIXES if len(word) > n)]


@dataclass
class Speller:
    """Finds the marker names of texts' words, disguised ones restored."""

    costs: np.ndarray
    word_costs: dict[str, float] = field(default_factory=dict)
    # Words met so far, and the weights of those that are marked.
    known: set[str] = field(default_factory=set)
    marked: dict[str, float] = field(default_factory=dict)

    def readings(self, word: str) -> list[str]:
        plain = word.strip(EDGES).rstrip("!|+-_")
        if " " in plain:
            # With and without doubled letters taken as repeats.
            whole = [restore(plain, self.costs), "".join(filter(str.isalpha, plain))]
            return [plain, *whole, *(w for letters in whole for w in part_words(letters, self.word_costs))]
        if not DISGUISED(plain):
            return [plain]
        # Also sign by sign, since two equal signs may be a doubled letter.
        signs = "".join(STANDS_FOR.get(c, c)[0] for c in plain if c not in SEPARATORS)
        return [plain, restore(plain, self.costs), signs]

    def words(self, text: str | None) -> set[str]:
        """Distinct lower-case words, with runs of single characters as one spaced word each."""
        lower = (text or "").lower()
        found = set(lower.split())
        if SINGLES(lower):
            found.update(" ".join(run.split()) for run in SPACED(lower))
        return found


def first_copies(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text_id and label of the labelled texts, of copies only one.

    Texts that agree in the least of any of some hashes over their three-word runs
    are copies.  The hashes are taken where the texts lie, so that only numbers are
    shuffled, however many documents have labels.
    """

    @F.arrow_udf("array<long>")
    def least_runs(texts: pa.Array) -> pa.Array:
        odd = np.arange(0x9E3779B1, 0x9E3779B1 + 2 * COPY_HASHES, 2, np.uint32)

        def least(text: str | None) -> np.ndarray:
            w = (text or "").lower().encode().split()
            runs = np.array([zlib.crc32(b" ".join(w[i : i + 3])) for i in range(max(1, len(w) - 2))], np.uint32)
            return np.array([(runs * o).min() for o in odd], np.int64)
        return pa.array([least(t.as_py()) for t in texts], pa.list_(pa.int64()))

    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_id"), least_runs("text").alias("runs"))
    first_ones = training_rows(hashed, labels, "toxic")
    for i in range(COPY_HASHES):
        first = F.min_by(F.struct("*"), F.struct("doc_id", "text_id")).alias("first")
        first_ones = first_ones.groupBy(F.col("runs")[i]).agg(first).select("first.*")
    return first_ones.select("doc_id", "text_id", "label")


def chosen_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """doc_id, text and label of the documents in ``chosen`` (doc_id, text_id, label), each once.

    A bitmap of fixed size, with a bit for each chosen text, rules out nearly all
    others where they lie.  So the chosen texts are shuffled and not all texts.
    """
    bit = F.pmod("text_id", F.lit(CHOSEN_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    cells = chosen.groupBy(F.floor(bit / 64).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(CHOSEN_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    shipped = documents.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def may_be_chosen(text_ids: pa.Array) -> pa.Array:
        bits = text_ids.to_numpy() % CHOSEN_BITS
        return pa.array((shipped.value[bits // 64] >> (bits % 64)) & 1 == 1)

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_id")).filter(may_be_chosen("text_id"))
    return texts.join(chosen, ["doc_id", "text_id"]).dropDuplicates(["doc_id", "text_id"]).select("doc_id", "text", "label")


def learn_markers(documents: DataFrame, labels: DataFrame, costs: np.ndarray) -> tuple[DataFrame, dict[str, float], dict[str, float]]:
    """All labelled texts without copies, the weights of the markers found in them, and word costs.

    Word costs are negative log shares of frequent words and of all words that are markers.

    Copies of one text would make its rare words look like markers, so they count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(costs)
        for batch in slices(batches):
            seen = {0.0: Counter(), 1.0: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                names = {n for w in speller.words(text) for r in speller.readings(w) if r for n in marker_names(r)}
                seen[label].update(names)
            names = list(seen[0.0] | seen[1.0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([seen[k][n] for n in names], pa.int64()) for k in (1.0, 0.0))],
                ["name", "toxic", "clean"])

    distinct = materialize(chosen_texts(documents, materialize(first_copies(documents, labels))))
    n = {r["label"]: r["n"] for r in distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = n.get(1.0, 0) + 0.5, n.get(0.0, 0) + 0.5
    counts = materialize(distinct.mapInArrow(count, "name string, toxic long, clean long").groupBy("name").agg(
        F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    weight = F.log(t / toxic) - F.log(c / clean) - ERRORS * F.sqrt(1 / t + 1 / c)
    marked = counts.filter(F.col("t") >= LEAST_TEXTS).select("name", (F.col("t") + F.col("c")).alias("n"), weight.alias("weight"))
    found = marked.filter(F.col("weight") > LEAST_WEIGHT).toArrow().to_pylist()
    words = counts.filter(F.col("name").rlike(rf"^\p{{L}}{{1,{LONGEST_WORD}}}$")).select("name", (F.col("t") + F.col("c")).alias("n"))
    frequent = words.orderBy(F.desc("n"), "name").limit(FREQUENT_WORDS).toArrow().to_pylist()
    seen = {r["name"]: r["n"] for r in frequent + found if r["name"].isalpha()}
    total = sum(seen.values())
    return distinct, {r["name"]: r["weight"] for r in found}, {name: math.log(total / n) for name, n in seen.items()}


@dataclass
class ToxicityModel:
    """Marker weights, letter and word costs, and how much a text's marked words say together."""

    markers: dict[str, float]
    costs: np.ndarray
    word_costs: dict[str, float]
    intercept: float = 0.0
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)

    @cached_property
    def starts(self) -> set[str]:
        """The first letters of all markers; a word that begins otherwise has none."""
        return {name[: PREFIXES[0]] for name in self.markers}

    def evidence(self, text: str | None, speller: Speller) -> tuple[float, float, float]:
        """Of the text's distinct marked words: the sum of weights, the greatest, and the log of their number."""
        known, marked, starts = speller.known, speller.marked, self.starts
        if len(known) > REMEMBERED:
            known.clear()
            marked.clear()
        words = speller.words(text)
        new = words - known
        for word in new:
            likely = [r for r in speller.readings(word) if r[: PREFIXES[0]] in starts]
            if likely and (weight := max(self.markers.get(n, 0.0) for r in likely for n in marker_names(r))):
                marked[word] = weight
        known |= new
        weights = [marked[word] for word in marked.keys() & words]
        return sum(weights), max(weights, default=0.0), math.log1p(len(weights))

    def score(self, text: str | None, speller: Speller) -> float:
        total = self.intercept + sum(c * e for c, e in zip(self.coefficients, self.evidence(text, speller)))
        return 1 / (1 + math.exp(-max(-50.0, min(total, 50.0))))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn letters from all documents, and markers and their joint weight from labelled ones.

    Without labels of both kinds every score is the share of toxic labels, 0.5 if there are none.
    """
    costs = letter_costs(count_letters(documents))
    rows, markers, word_costs = learn_markers(documents, labels, costs)
    model = ToxicityModel(markers, costs, word_costs)
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        speller = Speller(shipped.value.costs, shipped.value.word_costs)
        return pa.array([shipped.value.evidence(t.as_py(), speller) for t in texts], pa.list_(pa.float64()))

    measured = materialize(rows.select("label", evidence("text").alias("evidence")))
    share = measured.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return replace(model, intercept={None: 0.0, 0.0: -10.0, 1.0: 10.0}[share])
    fitted = LogisticRegression(regParam=0.001).fit(measured.select("label", array_to_vector("evidence").alias("features")))
    return replace(model, intercept=fitted.intercept, coefficients=tuple(fitted.coefficients.toArray().tolist()))


def with_toxicity(documents: DataFrame, model: ToxicityModel, score_col: str) -> DataFrame:
    """Add every whole text's score; a NULL or empty text has no marked words."""
    shipped = documents.sparkSession.sparkContext.broadcast(model)
    columns = documents.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        speller = Speller(model.costs, model.word_costs)
        for batch in slices(batches):
            scores = pa.array([model.score(t.as_py(), speller) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*columns, score_col])

    return documents.mapInArrow(score, documents.withColumn(score_col, F.lit(0.0)).schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; those held out were never learned from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels"))
    scored = with_toxicity(documents, model, "score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity score stays below ``TOXIC_SCORE``, in their own columns."""
    score = free_name(documents, "toxicity")
    scored = with_toxicity(documents, fit_toxicity(documents.select("doc_id", "text"), labels), score)
    return scored.filter(F.col(score) < TOXIC_SCORE).drop(score)
