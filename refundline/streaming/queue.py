"""The claim queue as a stream: decoded messages, dead letters and the latest-body table.

Deliveries (message_id, body, sent_ts, receive_count) land as Parquet files
in a queue folder, drained from the message queue in send order.  Two
streaming queries share that source, each with its own checkpoint:

* the decoder writes, per micro-batch, the well-formed deliveries' 27 fields
  and the dead letters (with message_id, reason and body); outputs are keyed
  by batch id and overwritten on replay, so a restart neither loses nor
  repeats a delivery;
* the latest-body table is a streaming grouped aggregation (greatest
  sent_ts, receive_count, body and a delivery count per message_id) whose
  state lives in Spark's checkpointed state store.  Each micro-batch emits
  only the keys it changed (update mode) and upserts them: the rows are
  written under the batch id, and a reader takes, per message_id, the row of
  the greatest batch id.  Once the upserts outnumber the table's rows, they are
  merged into a new version of it, so reading takes as long as the table has
  keys, however many batches made it.  The table depends only on the set of deliveries.

For large key counts, run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundline.plans import messages
from refundline.sinks.versions import Versions, replace_content
from refundline.streaming.batch_store import all_batches, write_batch

DELIVERY_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_ts", T.TimestampType()),
    T.StructField("receive_count", T.IntegerType()),
])


class QueuePaths:
    """Folders under one queue consumer's state folder."""

    def __init__(self, state_dir: str):
        self.decoder_checkpoint = os.path.join(state_dir, "checkpoint", "decoder")
        self.latest_checkpoint = os.path.join(state_dir, "checkpoint", "latest")
        self.messages = os.path.join(state_dir, "messages")
        self.dead_letters = os.path.join(state_dir, "dead_letters")
        self.latest = os.path.join(state_dir, "latest_by_id")
        self.upserts = os.path.join(state_dir, "latest_upserts")


def queue_stream(spark: SparkSession, queue_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Deliveries landed in ``queue_dir``, oldest file first."""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(queue_dir)
        .select(*[f.name for f in DELIVERY_SCHEMA.fields])
    )


def decoder_batches(paths: QueuePaths):
    """``foreachBatch`` function writing decoded messages and dead letters of one micro-batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decoded(batch).persist()
        try:
            good = decoded.filter("well_formed").select("message_id", "sent_ts", *messages.FIELD_KEYS)
            bad = decoded.filter(~F.col("well_formed")).select("message_id", "sent_ts", "receive_count", "reason", "body")
            write_batch(good, paths.messages, batch_id)
            write_batch(bad, paths.dead_letters, batch_id)
        finally:
            decoded.unpersist()

    return process


def latest_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per message_id, the latest well-formed delivery and the delivery count."""
    good = messages.decoded(stream).filter("well_formed")
    agg = good.groupBy("message_id").agg(
        F.max(F.struct("sent_ts", "receive_count", "body")).alias("_latest"), F.count(F.lit(1)).alias("deliveries")
    )
    return agg.select("message_id", "_latest.body", "_latest.sent_ts", F.col("deliveries").cast("bigint").alias("deliveries"))


def upserts_since(spark: SparkSession, paths: QueuePaths) -> str:
    """The folder for upserts made since the table's present version was written."""
    version = Versions(spark, paths.latest).current()
    return os.path.join(paths.upserts, os.path.basename(version) if version else "first")


def upsert_batches(paths: QueuePaths):
    """``foreachBatch`` function upserting the changed keys of one micro-batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, upserts_since(batch.sparkSession, paths), batch_id)

    return process


def read_latest(spark: SparkSession, paths: QueuePaths) -> DataFrame | None:
    """The latest-body table: per message_id, the row of its most recent upsert; None before the first."""
    merged = Versions(spark, paths.latest).read()
    folder = upserts_since(spark, paths)
    if all_batches(spark, folder) is None:
        return merged
    rows = spark.read.parquet(folder)
    if merged is not None:
        rows = rows.unionByName(merged.withColumn("batch_id", F.lit(-1)))
    newest = rows.groupBy("message_id").agg(
        F.max_by(F.struct("body", "sent_ts", "deliveries"), F.col("batch_id")).alias("_row")
    )
    return newest.select("message_id", "_row.body", "_row.sent_ts", "_row.deliveries")


def compact_latest(spark: SparkSession, paths: QueuePaths) -> bool:
    """Merge the upserts into a new version of the table if they outnumber its rows; returns whether they did.

    Merging only then keeps the writing in proportion to the upserts.  Readers see
    the old version until the new one is complete.  Nothing reads older versions and
    their upserts afterwards; they may be deleted.  Call it while no stream writes.
    """
    upserts, merged = all_batches(spark, upserts_since(spark, paths)), Versions(spark, paths.latest).read()
    if upserts is None or upserts.count() <= (merged.count() if merged is not None else 0):
        return False
    return replace_content(read_latest(spark, paths), paths.latest)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_decoder(spark: SparkSession, queue_dir: str, state_dir: str, files_per_batch: int = 1) -> None:
    """Decode every delivery now landed, resuming from the checkpoint."""
    paths = QueuePaths(state_dir)
    _run(queue_stream(spark, queue_dir, files_per_batch).writeStream.foreachBatch(decoder_batches(paths)),
         paths.decoder_checkpoint)


def run_latest_table(spark: SparkSession, queue_dir: str, state_dir: str, files_per_batch: int = 1) -> None:
    """Fold every delivery now landed into the latest-body table, resuming from the checkpoint."""
    paths = QueuePaths(state_dir)
    updates = latest_updates(queue_stream(spark, queue_dir, files_per_batch))
    _run(updates.writeStream.outputMode("update").foreachBatch(upsert_batches(paths)), paths.latest_checkpoint)
    compact_latest(spark, paths)


def decoded_messages(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every well-formed delivery decoded so far."""
    rows = all_batches(spark, QueuePaths(state_dir).messages)
    if rows is None:
        return messages.claim_messages(spark.createDataFrame([], DELIVERY_SCHEMA))
    return rows.select("message_id", "sent_ts", *messages.FIELD_KEYS)


def dead_letters_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = all_batches(spark, QueuePaths(state_dir).dead_letters)
    if rows is None:
        return messages.dead_letters(spark.createDataFrame([], DELIVERY_SCHEMA))
    return rows


def latest_table(spark: SparkSession, state_dir: str) -> DataFrame:
    table = read_latest(spark, QueuePaths(state_dir))
    return messages.latest_bodies(spark.createDataFrame([], DELIVERY_SCHEMA)) if table is None else table
