"""Exact Jaccard join of texts on word n-grams, and the groups that its links form.

A text is the set of its word n-grams, each hashed to 64 bits and ordered by
hash.  The join skips work in two ways:

* Blocks by position.  The hash order of a set is cut into blocks at fixed
  positions, as many as two similar sets may have differences, plus a few.  So
  two similar sets agree on whole blocks.  Index lists are kept per block
  content: a text meets only texts that share a whole block with it and skips
  all others, including the many that share just a common passage.  Similar sets
  share several blocks, so a text with fewer blocks in lists is skipped as well.
* Answers of a similar set.  The texts of a list are not compared with each
  other but with one leader, the text that shares most blocks.  Texts linked to
  the leader are connected, whatever links they have among themselves.  Two
  texts of which one is not linked to the leader can be linked only if they
  differ from it in common n-grams.  A few such texts are compared at once; for
  many, the next round lists their differences from the leader, rarest first,
  and most of these belong to a single text.

At first each text is compared with its strongest leader only.  The links found so
join most texts; lists whose texts are all joined by then can't change a group, and
only the others are followed further.  Rounds go on until no list is left, so no link
between groups is missed, and no list is ever expanded into pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundline.llm.text import free_name, n_words, slices
from refundline.operators.lineage import discard, materialize
from refundline.sources.tables import read_table

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
# Blocks that two similar sets share at least; see ``Blocks.shared``.
SHARED_BLOCKS = 3
# Members of a leader that one task compares, and up to how many are also compared with each other.
MEMBERS_PER_TASK, SMALL_GROUP = 2_000, 50
# Keys are shuffled in so many parts, one after the other; see ``shared_keys``.
KEY_PARTS = 4

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
_ODD = np.random.default_rng(5).integers(1, 2**63, 300, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[256]
    x = (x ^ (x >> np.uint64(29))) * _ODD[257]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each whole text's distinct word n-grams as sorted hashes.

    Words are split at ASCII white space, with A to Z in lower case.  A text
    with fewer words than ``words`` has one n-gram, all of it; one without words
    has none.
    """
    data = np.frombuffer(" ".join((t or "").replace("\0", "\1") + " \0" for t in texts).encode(), np.uint8)
    # A lone NUL ends each text; it is a word of its own here.
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    inside_at = np.flatnonzero(inside)
    first = np.searchsorted(inside_at, starts)
    lengths = np.diff(np.append(first, len(inside_at)))
    place = np.arange(len(inside_at)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _ODD[258]))
    hashes = _mix(np.add.reduceat(_ODD[_LOWER[data[inside_at]]] * powers[place], first) + lengths.astype(np.uint64))
    ends = np.flatnonzero(data[starts] == 0)
    # n-grams of the whole slice; those that reach past the end of their text are not used.
    grams = np.zeros(len(hashes), np.uint64)
    for i in range(min(words, len(hashes))):
        grams[: len(hashes) - i] += hashes[i:] * _ODD[260 + i]
    grams = _mix(grams)
    found, begin = [], 0
    for end in ends:
        n = end - begin
        if n >= words:
            found.append(np.unique(grams[begin : end - words + 1]))
        elif n:
            found.append(_mix((hashes[begin:end] * _ODD[260 : 260 + n]).sum(keepdims=True) + np.uint64(n)))
        else:
            found.append(np.zeros(0, np.uint64))
        begin = end + 1
    return found


class Blocks:
    """Cuts sets into blocks so that any two similar sets share ``shared`` blocks of one level.

    A level serves sets of two neighbouring size classes, which are just wide
    enough that similar sets lie in one class or in neighbouring ones.
    """

    def __init__(self, percent: int):
        self.percent, self.bounds = percent, [1]
        self.shared = lru_cache(maxsize=None)(self.shared)

    def bound(self, level: int) -> int:
        """The least size of a level's own class."""
        while len(self.bounds) <= level:
            last = self.bounds[-1]
            self.bounds.append(max(last + 1, (last - 1) * 100 // self.percent + 1))
        return self.bounds[level]

    def differences(self, level: int) -> int:
        """In how many n-grams similar sets of a level differ at most."""
        return 2 * (self.bound(level + 1) - 1) * (100 - self.percent) // (100 + self.percent)

    def shared(self, level: int) -> int:
        """How many blocks similar sets of a level share at least.

        A set with fewer empty blocks than that needn't list them, since it shares
        a filled one with every similar set.  Many unrelated sets have the same
        empty blocks, so there are as many shared blocks as leave this to few sets.
        """
        least, differences = self.bound(max(level - 1, 0)), self.differences(level)
        for shared in range(SHARED_BLOCKS, differences // 2 + 1):
            empty = (differences + shared) * exp(-least / (differences + shared))
            if shared > empty + 2 * sqrt(empty):
                return shared
        return max(SHARED_BLOCKS, differences // 2)

    def keys(self, grams: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """A set's block keys, and how many of them it shares at least with a similar set.

        Keys of odd levels are odd.  A set has keys of one even and one odd level,
        and two similar sets share that many of one level.
        """
        while self.bounds[-1] <= len(grams):
            self.bound(len(self.bounds))
        own = bisect_right(self.bounds, len(grams)) - 1
        found, least = [], [0, 0]
        for level in (own, own + 1):
            if not self.differences(level):
                continue  # Similar sets of this size are equal.
            shared = self.shared(level)
            blocks = self.differences(level) + shared
            block = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            salt = np.array([level], np.uint64) * _ODD[270]
            listed = [_mix(np.add.reduceat(_mix(grams), first) + block[first] * _ODD[271] + salt)]
            # Shared blocks that are empty count only if both sets list theirs.
            least[level % 2] = max(shared - (blocks - len(first)), 1)
            if blocks - len(first) >= shared:
                empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block[first])
                listed.append(_mix(empty * _ODD[271] + salt))
            found.extend(keys >> np.uint64(1) << np.uint64(1) | np.uint64(level % 2) for keys in listed)
        return np.concatenate(found) if found else np.zeros(0, np.uint64), least


def row_key() -> Column:
    """A document's key, never NULL: equal only for rows with the same doc_id and the same text."""
    return F.xxhash64("doc_id", "text")


def index_texts(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per text: doc_id, row_key, n_shingles, set_id (equal for equal sets), its block keys and least_shared.

    ``least_shared`` says how many keys, even or odd ones, a similar set has too.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(percent)
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            ids = [int(_mix(_mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in sets]
            keys, least = zip(*(blocks.keys(s) if len(s) else (s, [0, 0]) for s in sets))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row_key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))),
                pa.array(least, pa.list_(pa.int32())),
            ], ["doc_id", "row_key", "n_shingles", "set_id", "keys", "least_shared"])

    id_type = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(
        index, f"doc_id {id_type}, row_key long, n_shingles long, set_id long, keys array<long>, least_shared array<int>")


def shared_keys(listed: DataFrame) -> DataFrame:
    """The rows of ``listed`` whose key has two different members, with the key's number of rows (company).

    Most keys belong to one text only.  Little is kept of them, and lists are
    summed up before they are shuffled and joined back, so that a very long one
    is spread over tasks.  Shuffling all keys at once would take several times
    the texts' size on disk, so only a part of them is shuffled at a time.
    """
    found = []
    for i in range(KEY_PARTS):
        part = listed.filter(F.pmod("key", F.lit(KEY_PARTS)) == i)
        lists = part.groupBy(F.col("key").alias("list")).agg(
            F.count(F.lit(1)).alias("company"), F.min("member").alias("low"), F.max("member").alias("high"))
        lists = materialize(lists.filter("low < high").select("list", "company"))
        found.append(materialize(part.join(lists, F.col("key") == F.col("list")).drop("list")))
        discard(lists)
    return reduce(DataFrame.union, found)


def with_enough_keys(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``lists`` whose member has as many keys in lists as it shares with a similar set.

    Other members are linked with nothing.  Most texts that share a passage with
    some others are among them, so they are neither compared nor followed further.
    """
    odd = F.pmod("key", F.lit(2)).cast("int")
    counted = lists.groupBy("member", odd.alias("odd")).agg(F.count(F.lit(1)).alias("n")).join(
        sets.select(F.col("set_id").alias("member"), "least_shared"), "member")
    enough = counted.filter(F.col("n") >= F.col("least_shared")[F.col("odd")]).select(F.col("member").alias("kept"), "odd")
    return materialize(lists.join(enough, (F.col("member") == F.col("kept")) & (odd == F.col("odd")), "left_semi"))


def index_lists(listed: DataFrame) -> DataFrame:
    """Index lists that may hold new links, from rows (key, member, open, across).

    Such a list has two different members, one of them open; if it is for links
    across, between open members and others, it has both.  Adds to key and member
    the list's number of rows (company), its least member (low) and a signature,
    equal for lists of the same members.
    """
    lists = listed.groupBy(F.col("key").alias("list")).agg(
        F.count(F.lit(1)).alias("company"), F.min("member").alias("low"), F.max("member").alias("high"), F.max("open").alias("any_open"),
        F.min("open").alias("all_open"), F.max("across").alias("across"), F.bit_xor(F.xxhash64("member")).alias("signature"))
    lists = lists.filter("low < high AND any_open AND NOT (across AND all_open)").select("list", "company", "low", "signature")
    return materialize(listed.select("key", "member").join(lists, F.col("key") == F.col("list")).drop("list"))


def unjoined(lists: DataFrame, joined: DataFrame) -> DataFrame:
    """The lists whose members lie in two or more of the groups (node, root) found so far."""
    rooted = lists.join(joined, F.col("member") == F.col("node"), "left").withColumn("root", F.coalesce("root", "member"))
    apart = rooted.groupBy(F.col("key").alias("list")).agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
    return materialize(lists.join(apart.filter("least < greatest").select("list"), F.col("key") == F.col("list"), "left_semi"))


def by_leader(lists: DataFrame, strongest: bool = False, outside: bool = False) -> DataFrame:
    """Groups (group, leader, member, size): members of all lists that have the same leader.

    The leader of a list is its member with the most company over all its lists.
    With ``strongest``, each member comes with one of its leaders only, that with the most company.
    With ``outside``, a list takes the strongest leader that any of its members has in other lists;
    then the many lists of a large group have few leaders.
    """
    company = lists.groupBy("member").agg(F.sum("company").alias("total"))
    known = lists.select("key", "member").join(company, "member")
    leaders = known.groupBy(F.col("key").alias("list")).agg(F.max(F.struct("total", "member")).alias("led_by"))
    led = lists.select("key", "member").join(leaders, F.col("key") == F.col("list"))
    if outside:
        best = led.groupBy("member").agg(F.max("led_by").alias("led_by"))
        leaders = lists.join(best, "member").groupBy(F.col("key").alias("list")).agg(F.max("led_by").alias("led_by"))
        led = lists.select("key", "member").join(leaders, F.col("key") == F.col("list"))
    led = led.filter("member <> led_by.member")
    if strongest:
        pairs = led.groupBy("member").agg(F.max("led_by").alias("led_by")).select("member", F.col("led_by.member").alias("leader"))
    else:
        pairs = led.select("member", F.col("led_by.member").alias("leader")).distinct()
    sizes = pairs.groupBy("leader").agg(F.count(F.lit(1)).alias("size"))
    return pairs.join(sizes, "leader").select(F.col("leader").alias("group"), "leader", "member", "size")


def by_list(lists: DataFrame) -> DataFrame:
    """Groups of the same form: each short list once, however many keys have it, and long ones by leader."""
    short = lists.filter(F.col("company") <= SMALL_GROUP).filter("member <> low").select(
        F.col("signature").alias("group"), F.col("low").alias("leader"), "member", (F.col("company") - 1).alias("size"))
    return short.distinct().union(by_leader(lists.filter(F.col("company") > SMALL_GROUP)))


def compare(groups: DataFrame, texts: DataFrame, words: int, percent: int, differences: bool = True) -> DataFrame:
    """Compare members with their leaders: group, member, leader, linked, n_shingles and differing.

    In a small group, members that aren't linked to the leader are compared with
    the others too; links found so come as further rows, and nothing is left to
    do.  Members of larger groups come with all n-grams in which they differ from
    the leader, if ``differences`` are wanted.
    """
    parts = F.ceil(F.col("size") / MEMBERS_PER_TASK).cast("int")
    leaders = groups.select("group", "leader", "size").distinct().select(
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "group", "leader", F.col("leader").alias("member"), "size")
    members = groups.select(
        F.pmod(F.xxhash64("member"), parts).cast("int").alias("part"), "group", "leader", "member", "size")
    rows = leaders.union(members).join(texts.withColumnRenamed("set_id", "member"), "member")
    rows = rows.withColumn("follows", F.col("member") != F.col("leader"))
    rows = rows.repartition("group", "part").sortWithinPartitions("group", "leader", "part", "follows")

    def distance(a: np.ndarray, b: np.ndarray) -> tuple[bool, np.ndarray]:
        differing = np.setxor1d(a, b, assume_unique=True)
        union = (len(a) + len(b) + len(differing)) // 2
        return 100 * (union - len(differing)) >= percent * union, differing

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, earlier = np.zeros(0, np.uint64), []
        for batch in slices(batches):
            out = []
            columns = (batch.column(c).to_pylist() for c in ("group", "member", "leader", "size", "follows"))
            for group, member, leader, size, follows, own in zip(*columns, shingle_sets(batch.column("text").to_pylist(), words)):
                if not follows:
                    first, earlier = own, []
                    continue
                linked, differing = distance(own, first)
                small = size <= SMALL_GROUP
                out.append((group, member, leader, linked, len(own), differing.view(np.int64) if differences and not small else []))
                if small:
                    for other, was_linked, grams in earlier:
                        if not (linked and was_linked) and distance(own, grams)[0]:
                            out.append((group, member, other, True, len(own), []))
                    earlier.append((member, linked, own))
            if out:
                *plain, differing = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, plain), pa.array(differing, pa.list_(pa.int64()))],
                    ["group", "member", "leader", "linked", "n_shingles", "differing"])

    return rows.select("group", "member", "leader", "size", "follows", "text").mapInArrow(
        measure, "group long, member long, leader long, linked boolean, n_shingles long, differing array<long>")


def list_differences(compared: DataFrame, percent: int) -> DataFrame:
    """Index lists (key, member, open, across) by n-grams in which members of large groups differ from their leader.

    Members not linked to the leader are open.  Two similar members differ in at
    most ``most`` n-grams.  If their differences from the leader number d and e,
    they share at least (d + e - most) / 2 of them, so some shared one is among
    the first (d - e + most) / 2 + 1 in any common order.  Rarest first keeps the
    lists short: what sets the leader itself apart comes last.  Open members have
    many differences, which makes e large and the part to list small.  So links
    between two of them have lists of their own, apart from those across, between
    an open member and one linked to the leader.
    """
    large = compared.filter(F.size("differing") > 0).withColumn("d", F.size("differing")).withColumn("open", ~F.col("linked"))
    groups = large.groupBy("leader").agg(
        F.min(F.when(F.col("open"), F.col("d"))).alias("least_open"), F.min(F.when(F.col("linked"), F.col("d"))).alias("least_linked"),
        F.max("n_shingles").alias("largest"))
    groups = materialize(groups.filter("least_open IS NOT NULL"))
    partner = F.least("largest", F.floor(F.col("n_shingles") * 100 / percent))
    most = F.floor((F.col("n_shingles") + partner) * (100 - percent) / (100 + percent))

    def first(least: str) -> Column:
        return F.least(most, F.floor((F.col("d") - F.col(least) + most) / 2)) + 1

    members = materialize(large.join(groups, "leader").select(
        "leader", "member", "open", "d", first("least_open").alias("for_open"),
        F.when(F.col("least_linked").isNotNull(), first("least_linked")).alias("for_linked")))
    grams = large.join(groups.select("leader"), "leader", "left_semi").select("leader", "member", F.explode("differing").alias("gram"))
    shared = shared_keys(grams.select(F.xxhash64("leader", "gram").alias("key"), "leader", "member"))
    # A member's n-grams that no other has are the rarest, so they take the first places.
    # Where they fill all places to list, the member is linked with none of the others.
    counted = shared.groupBy("leader", "member").agg(F.count(F.lit(1)).alias("n_shared"))
    places = F.greatest("for_open", F.when(F.col("open"), F.col("for_linked")))
    listing = materialize(members.join(counted, ["leader", "member"]).filter(F.col("d") - F.col("n_shared") < places))
    own, listed = Window.partitionBy("leader", "member"), []
    for i in range(KEY_PARTS):
        part = shared.filter(F.pmod(F.xxhash64("member"), F.lit(KEY_PARTS)) == i)
        ranked = part.join(listing, ["leader", "member"]).withColumn(
            "place", F.col("d") - F.col("n_shared") + F.row_number().over(own.orderBy("company", "key")))
        placed = ranked.withColumn("across", F.explode(F.array(F.lit(False), F.lit(True)))).filter(
            "IF(across AND open, place <= for_linked, place <= for_open) AND (across OR open)")
        listed.append(materialize(placed.select(F.xxhash64("key", "across").alias("key"), "member", "open", "across")))
    discard(groups, members, shared, listing)
    return reduce(DataFrame.union, listed)


def connect(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: columns node and root.

    Alternates two steps that hang the neighbours of every node on the least of
    them, first the greater neighbours and then the others, until nothing moves.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        large = materialize(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        next_edges = materialize(moved.union(least.select("a", F.col("m").alias("b"))).distinct())
        discard(large, edges)
        edges = next_edges
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def with_first(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Every document's doc_id, row_key and n_shingles, and the first document of its group.

    ``first`` holds the doc_id and row_key of the document with the least doc_id;
    documents without one come last.  It is NULL for texts without words.
    """
    keyed = materialize(index_texts(documents, words, percent))
    indexed = materialize(keyed.drop("keys"))
    sets = materialize(indexed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"),
        F.min("least_shared").alias("least_shared")))
    # The keys are the bulk of the index, so one copy of them is kept at a time.
    one_each = materialize(keyed.join(sets.select(F.col("first.row_key").alias("row_key")), "row_key", "left_semi").select("set_id", "keys"))
    discard(keyed)
    all_lists = shared_keys(one_each.select(F.explode("keys").alias("key"), F.col("set_id").alias("member")))
    discard(one_each)
    lists = with_enough_keys(all_lists, sets)
    discard(all_lists)
    needed = lists.select(F.col("member").alias("set_id")).distinct().join(sets, "set_id").select(
        "set_id", F.col("first.row_key").alias("row_key"))
    one_text = documents.select("text", row_key().alias("row_key")).join(needed, "row_key")
    texts = materialize(one_text.groupBy("set_id").agg(F.min("text").alias("text")))
    links_of = lambda compared: compared.filter("linked").select(F.col("member").alias("a"), F.col("leader").alias("b"))
    joined = connect(links_of(compare(by_leader(lists, strongest=True), texts, words, percent, differences=False)))
    links, left = joined.select(F.col("node").alias("a"), F.col("root").alias("b")), unjoined(lists, joined)
    groups_left, more = materialize(by_leader(left, outside=True)), False
    while not groups_left.isEmpty():
        compared = materialize(compare(groups_left, texts, words, percent))
        links, more = links.union(materialize(links_of(compared))), True
        discard(lists, left, groups_left)
        differing = list_differences(compared, percent)
        discard(compared)
        lists = index_lists(differing)
        discard(differing)
        left = unjoined(lists, joined)
        groups_left = materialize(by_list(left))
    discard(lists, left, groups_left, texts)
    groups = sets.join(connect(links) if more else joined, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first", F.coalesce("root", "set_id").alias("root"))
    least = groups.groupBy("root").agg(F.min("first").alias("first"))
    named = groups.select("set_id", "root").join(least, "root").select("set_id", "first")
    return indexed.join(named, "set_id", "left").drop("set_id", "least_shared")


def group_texts(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """For every text, its set size and the least doc_id it is linked with, directly or through others.

    Two texts are linked when they share at least ``percent`` of all their
    distinct word n-grams.  Texts without words are linked with nothing.  Returns
    one row per document: doc_id, n_shingles, component_id.
    """
    return with_first(documents, words, percent).select(
        "doc_id", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"))


def keep_first_copies(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group, that with the least doc_id, in the documents' own columns.

    Texts without words stay.  Rows that repeat both doc_id and text are reduced
    to one, except texts without words that have no doc_id: nothing tells whether
    these are one document.
    """
    key = free_name(documents, "row_key")
    first = with_first(documents.select("doc_id", "text"), words, percent).filter("first IS NULL OR row_key = first.row_key")
    blank = F.col("doc_id").isNull() & (n_words(F.col("text")) == 0)
    kept = documents.filter(~blank).withColumn(key, row_key()).join(first.select(F.col("row_key").alias(key)), key, "left_semi")
    return kept.dropDuplicates([key]).select(*documents.columns).union(documents.filter(blank))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their distinct three-word runs."""
    return group_texts(read_table(spark, tables_dir, "documents"), words=3, percent=90)
