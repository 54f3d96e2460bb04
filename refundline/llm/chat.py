"""Format conversations for training from a declarative template.

A finite-state machine over roles checks the order of turns: its state is the
role that spoke last, and the template lists which roles may follow.  Each turn
becomes text segments, every one marked as trained on or not.  Control strings
that occur inside a text are escaped, so a reader can split the output at the
template's own markers and get every turn back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundline.llm.text import slices


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order roles may speak.

    ``opening`` and ``closing`` must begin with ``<|``.  ``follows`` maps the
    role that spoke last ("" before the first turn) to the roles that may speak
    next.  ``trained`` lists the roles whose texts a model learns to write.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })


CHAT = ChatTemplate()


def escape_text(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escape_role(role: Column) -> Column:
    """As for a text; a line end, which would close the turn's first line, becomes ``<n|``."""
    return F.replace(F.regexp_replace(role, r"<(\\*n?)\|", r"<\\$1|"), F.lit("\n"), F.lit("<n|"))


def unescape_text(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"<\\(\\*n?)\|", r"<\1|", role.replace("<n|", "\n"))


def format_turns(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per turn: conv_id, position (from 0), segments (text, trained) and in_order.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, role
    and text, NULL first, so repeated turns have a defined order.  NULL roles and
    texts count as empty.  A turn whose role may not follow the one before has
    in_order false and is formatted all the same.  The rows of a conversation
    come out together and in order; Spark spills a long one to disk.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    allowed = [f"{last}\n{role}" for last, roles in template.follows.items() for role in roles]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.lag(role, 1, "").over(order)
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return turns.select(
        "conv_id",
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        F.array(
            segment(F.concat(F.lit(template.opening), escape_role(role), F.lit("\n")), F.lit(False)),
            segment(escape_text(text), role.isin(list(template.trained))),
            segment(F.lit(template.closing + "\n"), F.lit(False)),
        ).alias("segments"),
        F.concat(last, F.lit("\n"), role).isin(allowed).alias("in_order"),
    )


def read_turn(formatted: str, template: ChatTemplate = CHAT) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    found = re.fullmatch(f"{re.escape(template.opening)}(.*)\n((?s:.*)){re.escape(template.closing)}\n", formatted)
    if not found or template.opening in found[2] or template.closing in found[2]:
        raise ValueError("not a single formatted turn")
    return unescape_role(found[1]), unescape_text(found[2])


class _Digest:
    """Running digests of one conversation, which need no more memory for a longer one."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.chars, self.broken = conv_id, 0, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segments: list[dict], in_order: bool, template: ChatTemplate) -> None:
        formatted = "".join(s["text"] for s in segments)
        role, text = read_turn(formatted, template)
        trained = "".join(unescape_text(s["text"]) for s in segments if s["trained"])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(trained.encode())
        self.n_turns += 1
        self.loss_chars += len(trained)
        self.chars += len(formatted)
        self.broken += not in_order

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.broken)


DIGESTS = ("conv_id {}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, out_of_order long")


def digest_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format conversations, read the output back and return one row of digests for each.

    turns_sha256 covers every turn's role and text as read back, each followed by
    a line end.  loss_chars and loss_sha256 cover the text that is trained on, and
    out_of_order counts turns that break the template's order of roles.
    """
    names = [f.split()[0] for f in DIGESTS.split(", ")]
    schema = DIGESTS.format(dict(turns.dtypes)["conv_id"])
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
        now, done = None, []
        for batch in slices(batches):
            types[0] = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now.conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Digest(row["conv_id"])
                now.add(row["segments"], row["in_order"], template)
            if done:
                yield batch_of(done)
                done = []
        if now is not None:
            yield batch_of([now.row()])

    return format_turns(turns, template).select("conv_id", "segments", "in_order").mapInArrow(digest, schema)
