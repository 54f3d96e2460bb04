"""Claim inboxes as file streams: each new file processed once, restart-safe.

The Parquet inbox holds one folder per claim file (``src_file_name=<name>``)
and the fixed-width inbox one text file per folder (``file_name=<name>``).
Files are taken oldest first, many small ones or few large ones at a time, so the
number of micro-batches follows the data and not the number of files.  Of files
sent under one name the oldest counts.  Every micro-batch applies the same intake
rules as the batch jobs, carrying the state those rules need across batches
(the next claim id, files already taken, control numbers already seen).
With the checkpoint and the batch-keyed outputs, stopping and restarting at
any point gives the same final tables as one batch run over all files.

Fixed-width lines go through two streams.  The first numbers and parses the lines
of each new file.  The second judges them: Spark's state store keeps the control
numbers of all lines so far, so its work grows with the new lines and not with
the history.  For many control numbers, run the session with the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundline import codes
from refundline.contracts import ERROR_CODE_FIELDS, RAW_CLAIM_FIELDS
from refundline.plans import claim_intake, fixed_width_intake
from refundline.sources.files import number_text_lines
from refundline.sources.fixed_width import parse_records
from refundline.streaming.batch_store import all_batches, batch_path, earlier_batches, write_batch

# Size of the new files that one micro-batch takes, unless their number is given.
BATCH_BYTES = 1 << 30

# Columns of the fixed-width inbox stream: one line of text and its file's
# name (from the ``file_name=<name>`` folder).
TEXT_FILE_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("file_name", T.StringType())])

# What the state of the fixed-width inbox is made from; ``batch_id`` is the micro-batch that parsed the line.
PARSED_LINE_SCHEMA = "claim_control_no string, malformed boolean, batch_id bigint"

CLAIM_FILE_SCHEMA = T.StructType(
    [T.StructField("file_row_num", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_CLAIM_FIELDS + ("err_rec_cnt",) + ERROR_CODE_FIELDS]
    + [T.StructField("src_file_name", T.StringType())]
)


class InboxPaths:
    """Folders under one inbox job's state folder: checkpoint, outputs and carried state."""

    def __init__(self, state_dir: str):
        self.checkpoint = os.path.join(state_dir, "checkpoint")
        self.accepted = os.path.join(state_dir, "accepted")
        self.errors = os.path.join(state_dir, "error_codes")
        self.quarantine = os.path.join(state_dir, "quarantine")
        self.ledger = os.path.join(state_dir, "ledger")
        self.sequence = os.path.join(state_dir, "sequence")
        self.lines = os.path.join(state_dir, "lines")
        self.judging = os.path.join(state_dir, "checkpoint-judging")


def first_files(batch: DataFrame, name_col: str) -> DataFrame:
    """The batch without files whose name an older file of the batch has."""
    path = F.col("_metadata.file_path")
    files = batch.select(name_col, F.col("_metadata.file_modification_time").alias("sent"), path.alias("later")).distinct()
    order = Window.partitionBy(name_col).orderBy("sent", "later")
    later = files.filter(F.col(name_col).isNotNull()).withColumn("place", F.row_number().over(order)).filter("place > 1")
    return batch.join(F.broadcast(later.select("later")), path == F.col("later"), "left_anti")


def _claim_batch(spark: SparkSession, paths: InboxPaths, start_id: int, sources: Mapping[str, str]):
    def process(batch: DataFrame, batch_id: int) -> None:
        ledger = earlier_batches(spark, paths.ledger, batch_id)
        rows = first_files(batch, "src_file_name").select(*[c.name for c in CLAIM_FILE_SCHEMA.fields])
        if ledger is not None:
            rows = rows.join(ledger.select("src_file_name"), "src_file_name", "left_anti")
        seq = earlier_batches(spark, paths.sequence, batch_id)
        next_id = start_id
        if seq is not None:
            got = seq.agg(F.max("next_id")).first()[0]
            next_id = got if got is not None else start_id
        tagged = claim_intake.tag_rows(rows, next_id, sources).persist()
        try:
            write_batch(claim_intake.accepted_claims(tagged), paths.accepted, batch_id)
            write_batch(claim_intake.accepted_error_codes(tagged), paths.errors, batch_id)
            rejects = tagged.filter(F.col("outcome") != claim_intake.OUTCOME_ACCEPTED).drop("bad_columns", "next_id")
            write_batch(rejects, paths.quarantine, batch_id, "csv", header="true")
            outcomes = claim_intake.outcome_counts(tagged)
            write_batch(outcomes, paths.ledger, batch_id)
            after = tagged.agg(F.max("next_id").alias("next_id")).select(F.coalesce("next_id", F.lit(next_id)).alias("next_id"))
            write_batch(after, paths.sequence, batch_id)
        finally:
            tagged.unpersist()

    return process


def _limited(reader, files_per_batch: int | None):
    """Limit what one micro-batch takes: a number of files, or ``BATCH_BYTES`` if none is given."""
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _archived(reader, archive_dir: str | None):
    """Ask the file source to move each file to ``archive_dir`` once its batch is committed."""
    if archive_dir is None:
        return reader
    return reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)


def _run_available(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    """Run ``process`` over every file available now, then stop; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode).foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def claim_inbox_stream(spark: SparkSession, inbox_dir: str, files_per_batch: int | None = 1,
                       archive_dir: str | None = None) -> DataFrame:
    """The Parquet claim inbox as a file stream, oldest file first."""
    reader = _limited(spark.readStream.schema(CLAIM_FILE_SCHEMA).option("basePath", inbox_dir), files_per_batch)
    return _archived(reader, archive_dir).parquet(inbox_dir).select("*", "_metadata")


def claim_inbox_batches(spark: SparkSession, state_dir: str, start_id: int = claim_intake.DEFAULT_START_ID,
                        sources: Mapping[str, str] = codes.SOURCE_CODES):
    """The ``foreachBatch`` function of the Parquet claim inbox."""
    return _claim_batch(spark, InboxPaths(state_dir), start_id, sources)


def accepted_claims_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    """Accepted claims written by every committed or replayed batch of the claim inbox."""
    accepted = all_batches(spark, InboxPaths(state_dir).accepted)
    if accepted is None:
        return spark.createDataFrame([], claim_intake.accepted_claims_schema())
    return accepted.select(*claim_intake.ACCEPTED_COLUMNS)


def run_claim_inbox(spark: SparkSession, inbox_dir: str, state_dir: str, start_id: int = claim_intake.DEFAULT_START_ID,
                    sources: Mapping[str, str] = codes.SOURCE_CODES, files_per_batch: int | None = None,
                    archive_dir: str | None = None) -> DataFrame:
    """Process every file now in the Parquet claim inbox, resuming from the checkpoint; return all accepted claims.

    ``archive_dir``, when given, receives each processed file once its batch
    is committed (Spark's file-source archiving).
    """
    stream = claim_inbox_stream(spark, inbox_dir, files_per_batch, archive_dir)
    _run_available(stream, claim_inbox_batches(spark, state_dir, start_id, sources), InboxPaths(state_dir).checkpoint)
    return accepted_claims_so_far(spark, state_dir)


def _fixed_width_batch(spark: SparkSession, paths: InboxPaths):
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = number_text_lines(first_files(batch, "file_name"), name_col="file_name")
        ledger = earlier_batches(spark, paths.ledger, batch_id)
        if ledger is not None:
            lines = lines.join(ledger.select("file_name"), "file_name", "left_anti")
        write_batch(parse_records(lines), paths.lines, batch_id)
        taken = spark.read.parquet(batch_path(paths.lines, batch_id)).select("file_name").distinct()
        write_batch(taken, paths.ledger, batch_id)

    return process


def control_numbers(lines: DataFrame) -> DataFrame:
    """Streaming aggregation over parsed lines: the first batch (``since``) of each control number.

    Malformed lines and blank numbers don't count.  Each batch of lines also has a row
    of its own, with its id in ``lines_of``, which tells a reader what the update is about.
    """
    number = F.when(~F.col("malformed") & (F.col("claim_control_no") != ""), F.col("claim_control_no"))
    keys = F.array(
        F.struct(number.alias("claim_control_no"), F.lit(None).cast("bigint").alias("lines_of")),
        F.struct(F.lit(None).cast("string").alias("claim_control_no"), F.col("batch_id").alias("lines_of")),
    )
    keyed = lines.select("batch_id", F.explode(keys).alias("key")).select("batch_id", "key.*")
    return keyed.groupBy("claim_control_no", "lines_of").agg(F.min("batch_id").alias("since"))


def _judge_lines(spark: SparkSession, paths: InboxPaths):
    def process(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        try:
            new = [r.lines_of for r in updates.filter("lines_of IS NOT NULL").select("lines_of").collect()]
            if not new:
                return
            seen = updates.filter(F.col("claim_control_no").isNotNull() & (F.col("since") < min(new)))
            parsed = spark.read.parquet(paths.lines).filter(F.col("batch_id").isin(new)).drop("batch_id")
            tagged = fixed_width_intake.tag_lines(parsed, already_seen=seen).persist()
            write_batch(fixed_width_intake.accepted_lines(tagged), paths.accepted, batch_id)
            rejects = tagged.filter(F.col("outcome") != fixed_width_intake.OUTCOME_ACCEPTED).drop("bad_columns")
            write_batch(rejects, paths.quarantine, batch_id, "csv", header="true")
            tagged.unpersist()
        finally:
            updates.unpersist()

    return process


def fixed_width_inbox_stream(spark: SparkSession, inbox_dir: str, files_per_batch: int | None = 1,
                             archive_dir: str | None = None) -> DataFrame:
    """The fixed-width inbox as a stream of text lines with their file metadata, oldest file first.

    Lines are read split by split (a large file is spread over tasks) and
    numbered per file in each micro-batch by ``number_text_lines``.
    """
    reader = _limited(spark.readStream.format("text").schema(TEXT_FILE_SCHEMA).option("basePath", inbox_dir), files_per_batch)
    return _archived(reader, archive_dir).load(inbox_dir).select("value", "file_name", "_metadata")


def fixed_width_inbox_batches(spark: SparkSession, state_dir: str):
    """The ``foreachBatch`` function that numbers and parses the lines of the fixed-width inbox."""
    return _fixed_width_batch(spark, InboxPaths(state_dir))


def accepted_lines_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    """Accepted fixed-width lines written by every batch of the fixed-width inbox."""
    cols = ["file_name", "line_num", *fixed_width_intake.PARSED_FIELDS]
    accepted = all_batches(spark, InboxPaths(state_dir).accepted)
    if accepted is None:
        return parse_records(spark.createDataFrame([], "file_name string, line_num bigint, line string")).select(*cols)
    return accepted.select(*cols)


def run_fixed_width_inbox(spark: SparkSession, inbox_dir: str, state_dir: str, files_per_batch: int | None = None,
                          archive_dir: str | None = None) -> DataFrame:
    """Process every text file now in the fixed-width inbox, resuming from the checkpoint; return accepted lines."""
    stream = fixed_width_inbox_stream(spark, inbox_dir, files_per_batch, archive_dir)
    paths = InboxPaths(state_dir)
    _run_available(stream, fixed_width_inbox_batches(spark, state_dir), paths.checkpoint)
    if all_batches(spark, paths.lines) is not None:
        parsed = spark.readStream.schema(PARSED_LINE_SCHEMA).option("basePath", paths.lines).parquet(paths.lines)
        _run_available(control_numbers(parsed), _judge_lines(spark, paths), paths.judging, "update")
    return accepted_lines_so_far(spark, state_dir)
