"""Sending queued messages as a stream: groups of ten, resends within the window dropped.

Messages (dedup_id, body, queued_ts) land in an outbox folder.  The sender
drops a message whose de-duplication ID was already sent within the
de-duplication window (``withWatermark`` plus
``dropDuplicatesWithinWatermark``; the seen IDs live in the checkpointed
state store and are forgotten once the watermark, which trails the newest
queued time by the window, has passed them), then numbers each micro-batch's messages into groups of
``group_size`` with one group ID per send.  Groups are written under
the batch id and overwritten on replay, so a restart forms each group once.

``deliver`` hands the groups to the message queue and records what became of
each message.  Messages that the queue did not take are sent again, in the same
call and in later ones; messages that it took are not.  It reads only the groups
formed since the last delivery and the failures that were left, never the whole
history.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundline.operators.sequence import number_within
from refundline.streaming.batch_store import all_batches, batch_path, newest_batch, write_batch

GROUP_SIZE = 10
DEDUP_WINDOW = "5 minutes"
# Deliveries are recorded in lots of this many messages.
RECORDED_AT_ONCE = 1000

# Sends one group, given its ID and its messages (entry_id, dedup_id and body), and returns
# the reason for each entry that the queue did not take.
Send = Callable[[str, Sequence[Mapping]], Mapping[int, str]]

OUTBOX_SCHEMA = T.StructType([
    T.StructField("dedup_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("queued_ts", T.TimestampType()),
])


def deduplicated(messages: DataFrame, window: str = DEDUP_WINDOW) -> DataFrame:
    """Messages with any repeat of a de-duplication ID within ``window`` of its first sending removed."""
    return messages.withWatermark("queued_ts", window).dropDuplicatesWithinWatermark(["dedup_id"])


def grouped(batch: DataFrame, batch_id: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """One micro-batch's messages numbered into sends of ``group_size``.

    They are ordered by the hash of their de-duplication ID, so many tasks number
    them however alike the IDs are.
    """
    place = F.xxhash64("dedup_id")
    numbered = number_within(batch, [], [place, F.col("dedup_id")], [F.shiftright(place, 48)], "_pos")
    k = F.col("_pos") - 1
    return numbered.select(
        F.concat(F.lit(f"{batch_id}-"), F.floor(k / group_size).cast("string")).alias("group_id"),
        F.pmod(k, F.lit(group_size)).cast("int").alias("entry_id"),
        "dedup_id", "body", "queued_ts",
    )


def run_sender(spark: SparkSession, outbox_dir: str, state_dir: str, window: str = DEDUP_WINDOW,
               group_size: int = GROUP_SIZE) -> DataFrame:
    """Form groups of every message now in the outbox, resuming from the checkpoint; return all groups so far."""
    sent = os.path.join(state_dir, "sent")
    stream = deduplicated(spark.readStream.schema(OUTBOX_SCHEMA).option("maxFilesPerTrigger", 1).parquet(outbox_dir), window)
    query = (
        stream.writeStream.foreachBatch(lambda b, i: write_batch(grouped(b, i, group_size), sent, i))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    out = all_batches(spark, sent)
    if out is None:
        return grouped(spark.createDataFrame([], OUTBOX_SCHEMA), 0, group_size)
    return out


def attempted(pending: DataFrame, send: Send) -> DataFrame:
    """``pending`` with each message sent once more: ``attempts`` counted up, ``error`` NULL if the queue took it.

    A group whose sending raises an exception has failed as a whole, with the exception as its error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done = None, []

        def messages() -> Iterator[dict]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                yield from batch.to_pylist()

        for group_id, found in groupby(messages(), key=lambda m: m["group_id"]):
            group = list(found)
            try:
                errors = send(group_id, [{k: m[k] for k in ("entry_id", "dedup_id", "body")} for m in group])
            except Exception as problem:
                errors = {m["entry_id"]: repr(problem) for m in group}
            done += [m | {"attempts": m["attempts"] + 1, "error": errors.get(m["entry_id"])} for m in group]
            if len(done) >= RECORDED_AT_ONCE:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    return pending.repartition("group_id").sortWithinPartitions("group_id", "entry_id").mapInArrow(run, pending.schema)


def deliver(spark: SparkSession, state_dir: str, send: Send, attempts: int = 3) -> DataFrame:
    """Send the groups that ``run_sender`` formed and the failures left before; return what the queue still refuses.

    Each message is tried up to ``attempts`` times a call.  Every round of
    sending writes its outcomes to ``deliveries`` before the next begins.  When a
    round is cut short or an executor is lost, the groups whose outcomes were not
    recorded go out again under their old de-duplication IDs, by which the queue
    drops repeats.
    """
    groups, record = os.path.join(state_dir, "sent"), os.path.join(state_dir, "deliveries")
    formed = newest_batch(spark, groups)
    for _ in range(attempts):
        last = newest_batch(spark, record)
        left, taken = None, -1
        if last is not None:
            outcomes = spark.read.parquet(batch_path(record, last))
            left, taken = outcomes.filter("error IS NOT NULL"), outcomes.agg(F.max("formed")).first()[0]
        pending = left
        if formed is not None and formed > taken:
            new = spark.read.parquet(groups).filter(F.col("batch_id") > taken).drop("batch_id").withColumns(
                {"attempts": F.lit(0), "error": F.lit(None).cast("string"), "formed": F.lit(formed)})
            pending = new if left is None else left.unionByName(new)
        if pending is None or pending.isEmpty():
            break
        write_batch(attempted(pending.withColumn("formed", F.lit(formed)), send), record, 0 if last is None else last + 1)
    last = newest_batch(spark, record)
    if last is None:
        return grouped(spark.createDataFrame([], OUTBOX_SCHEMA), 0).selectExpr("*", "0 AS attempts", "'' AS error")
    return spark.read.parquet(batch_path(record, last)).filter("error IS NOT NULL").drop("formed")


def delivered(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Every message that the queue has taken so far; None before the first delivery."""
    outcomes = all_batches(spark, os.path.join(state_dir, "deliveries"))
    return None if outcomes is None else outcomes.filter("error IS NULL").drop("error", "formed")
