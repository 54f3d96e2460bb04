"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has turns of user and assistant in pairs, after
at most one of the system.  Turns can be kept, given the role that is due, deleted,
or inserted without text.  Which role is due depends on one of four states, so the
cheapest edits up to a turn are a vector of four costs.

The edits are found by Hirschberg's method: costs from the start and costs from
the end meet in the middle of the conversation, which shows the state that the best
edits pass there, and both halves are solved in the same way.  That needs one
character of memory for a turn.  Where several ways cost the same, the one with the
least audit (the initials of its edits, in order) is taken: each cost from the start
carries the rank of its audit among the four.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundline.llm.text import WORD, slices
from refundline.operators.lineage import materialize

# States: no turn yet, after the system, after a user, after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The state that the role which is due leads to.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
# A turn is coded by its role's initial ("o" for others), in upper case if its text
# is cut off.  The other codes: a turn that must go, and the end of the conversation.
GOES, END = "x", "$"
# Turns whose edits are kept together in one value.
BLOCK = 1 << 16
WHITE = " \t\n\x0b\x0c\r"


def _moves(code: str) -> list[dict[int, tuple[int, str]]]:
    """For each state, the states that a turn of this code can lead to, with the least cost and its edits."""
    table = []
    for start in STATES:
        ways: list[tuple[int, int, str]] = []
        state, cost, edits = start, 0, ""
        for _ in range(3):
            if code == END:
                if state in (NOTHING, ASSISTANT):
                    ways.append((ASSISTANT, cost, edits))
            else:
                ways.append((state, cost + DELETE_COST, edits + "D"))
                if code != GOES:
                    left = cost + TRUNCATED_COST * code.isupper()
                    ways.append((DUE[state], left + REROLE_COST, edits + "R"))
                    own = INITIALS.get(code.lower())
                    if own == DUE[state] or own == SYSTEM and state == NOTHING:
                        ways.append((own, left, edits + "K"))
            state, cost, edits = DUE[state], cost + INSERT_COST, edits + "I"
        table.append({to: min(w[1:] for w in ways if w[0] == to) for to in {w[0] for w in ways}})
    return table


MOVES = {code: _moves(code) for code in "suaoSUAO" + GOES + END}


# Vectors hold costs above their least, so few different ones occur and each step is worked out once.
@lru_cache(maxsize=None)
def ahead(costs: tuple, code: str) -> tuple:
    """Costs from the start, each with the rank of its audit, after one more turn."""
    best = {}
    for state, way in enumerate(costs):
        if way:
            for to, (cost, edits) in MOVES[code][state].items():
                best[to] = min(best.get(to, (float("inf"),)), (way[0] + cost, way[1], edits))
    least = min(way[0] for way in best.values())
    ranks = sorted(way[1:] for way in best.values())
    return tuple((best[s][0] - least, ranks.index(best[s][1:])) if s in best else None for s in STATES)


@lru_cache(maxsize=None)
def behind(costs: tuple, code: str) -> tuple:
    """Costs to the end, before one more turn."""
    ways = [min(cost + costs[to] for to, (cost, _) in moves.items()) for moves in MOVES[code]]
    return tuple(way - min(ways) for way in ways)


def cheapest_edits(codes: str) -> tuple[int, list[str]]:
    """Least cost of a conversation's coded turns, and the edits at each of them and at its end."""
    codes += END
    edits, total = [], 0
    open_parts = [(0, len(codes), NOTHING, ASSISTANT)]
    while open_parts:
        first, last, start, end = open_parts.pop()
        if last - first == 1:
            cost, edit = MOVES[codes[first]][start][end]
            total += cost
            edits.append(edit)
            continue
        middle = (first + last) // 2
        left = tuple((0, 0) if s == start else None for s in STATES)
        for i in range(first, middle):
            left = ahead(left, codes[i])
        right = tuple(0 if s == end else float("inf") for s in STATES)
        for i in range(last - 1, middle - 1, -1):
            right = behind(right, codes[i])
        cross = min((s for s in STATES if left[s]), key=lambda s: (left[s][0] + right[s], left[s][1]))
        open_parts += [(middle, last, cross, end), (first, middle, start, cross)]
    return total, edits


def coded_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their position, code and faults, written once.

    Turns are ordered by turn, role and text, NULL first.  NULL roles and texts
    count as empty.  The first fault of a turn counts: blank, duplicate (its role
    and text came earlier) or truncated (it doesn't end in ``.``, ``!`` or ``?``).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    rows = rows.withColumn("repeat", F.row_number().over(same) > 1)
    initial = F.left("role", F.lit(1))
    before = F.lag(initial).over(order)
    ends = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).isin(".", "!", "?")
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("repeat"), "duplicate").when(~ends, "truncated"))
    code = F.when(initial.isin(list(INITIALS)), initial).otherwise("o")
    return materialize(rows.select(
        "conv_id", "turn", "role", "text",
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        fault.alias("fault"),
        F.when(fault == "truncated", F.upper(code)).when(fault.isNotNull(), GOES).otherwise(code).alias("code"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    ))


def plan_repairs(coded: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the least cost of a repair and the edits.

    ``edits`` holds the initials of all edits, cut into one text for each
    ``BLOCK`` turns.  A conversation takes one character a turn here, no more than its audit.
    """
    counts = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    block = F.floor(F.col("position") / BLOCK)
    blocks = coded.groupBy("conv_id", block.alias("block")).agg(
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("position", "code"))), lambda r: r["code"])).alias("codes"),
        *[c.alias(name) for name, c in counts.items()], F.count_if("illegal").alias("illegal"),
        F.count_if("new_turn").alias("turns"), F.min("turn").alias("least"), F.max("turn").alias("greatest"))
    whole = blocks.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "codes"))), lambda r: r["codes"]).alias("codes"),
        F.coalesce(F.max("greatest") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in (*counts, "illegal")])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            costs, edits = [], []
            for codes in batch.column("codes").to_pylist():
                cost, found = cheapest_edits("".join(codes))
                costs.append(cost)
                # What is inserted at the end belongs to the last turn's block.
                found[-2:] = ["".join(found[-2:])]
                edits.append(["".join(found[i : i + BLOCK]) for i in range(0, len(found), BLOCK)])
            kept = [c for c in batch.schema.names if c != "codes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(costs, pa.int64()), pa.array(edits, pa.list_(pa.string()))],
                                             [*kept, "cost", "edits"])

    schema = whole.drop("codes").withColumns({"cost": F.lit(0).cast("long"), "edits": F.array(F.lit(""))}).schema
    return materialize(whole.mapInArrow(plan, schema))


class _Editor:
    """Applies a conversation's edits to its turns as they come."""

    def __init__(self):
        self.state, self.steps = NOTHING, iter(())

    def start(self, edits: str, first: bool) -> None:
        if first:
            self.state = NOTHING
        self.steps = iter(re.findall("I*[KRD]|I+", edits))

    def apply(self, role: str | None, text: str | None) -> Iterable[tuple[str, str, str]]:
        """The turns (role, text, edit) that the next step leaves; without a turn, those inserted at the end."""
        for edit in next(self.steps, ""):
            if edit == "K":
                self.state = INITIALS[role[0]]
                yield role, text, edit
            elif edit != "D":
                self.state = DUE[self.state]
                yield ROLES[self.state], text if edit == "R" else "", edit


def repair_turns(coded: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, role, text and edit (K kept, R new role, I inserted).

    A conversation's turns come out together and in order, and are read one after
    another, so that Spark spills a long conversation to disk.
    """
    block = F.floor(F.col("position") / BLOCK)
    texts = coded.select("conv_id", block.alias("block"), "position", "role", "text", F.lit(None).cast("string").alias("edits"))
    steps = plans.select("conv_id", F.posexplode("edits").alias("block", "edits"), F.size("edits").alias("blocks"))
    steps = steps.select("conv_id", F.col("block").cast("long"), F.lit(-1).cast("long").alias("position"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), "edits")
    # A last row after each conversation's turns, for what is inserted at its end.
    ends = plans.select("conv_id", F.size("edits").cast("long").alias("block"), F.lit(-1).cast("long").alias("position"),
                        F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("edits"))
    mixed = texts.union(steps).union(ends).repartition("conv_id").sortWithinPartitions("conv_id", "block", "position")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = _Editor()
        for batch in slices(batches):
            kept, turns = [], []
            for i, row in enumerate(batch.select(["block", "role", "text", "edits"]).to_pylist()):
                if row["edits"] is not None:
                    editor.start(row["edits"], row["block"] == 0)
                    continue
                for turn in editor.apply(row["role"], row["text"]):
                    kept.append(i)
                    turns.append(turn)
            columns = list(zip(*turns)) or [(), (), ()]
            ids = batch.column("conv_id").take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.string()) for c in columns)], ["conv_id", "role", "text", "edit"])

    return mixed.mapInArrow(apply, coded.select("conv_id", "role", "text", F.lit("").alias("edit")).schema)


def digest_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with the digest of its lines ``role:text``; turns must come together and in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, lines, kind = None, None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([lines.hexdigest()])], ["conv_id", "repaired_sha256"])
        for batch in slices(batches):
            kind = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                line = f"{row['role']}:{row['text']}"
                if lines is None or row["conv_id"] != now:
                    if lines is not None:
                        yield done()
                    now, lines = row["conv_id"], hashlib.sha256(line.encode())
                else:
                    lines.update(f"\n{line}".encode())
        if lines is not None:
            yield done()

    return turns.mapInArrow(digest, turns.select("conv_id", F.lit("").alias("repaired_sha256")).schema)


def digest_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations and return one row for each conv_id in ``conversations``.

    gaps counts turn numbers missing between the least and the greatest; blank,
    duplicate and truncated count turns by their first fault; illegal counts
    neighbours whose roles may not follow each other.  cost and audit describe the
    cheapest repair, repaired_sha256 its result.  A conversation without turns has zeros
    and an empty audit.
    """
    coded = coded_turns(turns)
    plans = plan_repairs(coded)
    digests = digest_turns(repair_turns(coded, plans))
    named = lambda df, name: df.withColumnRenamed("conv_id", name)
    wanted = conversations.select("conv_id").distinct()
    found = wanted.join(named(plans, "_planned"), F.col("conv_id").eqNullSafe(F.col("_planned")), "left")
    found = found.join(named(digests, "_digested"), F.col("conv_id").eqNullSafe(F.col("_digested")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.concat_ws("", "edits"), F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
