"""Payee bank extract and the export bookmark.

The bookmark is the last bank export's manifest time plus a lag; it is a
single value, computed first and then applied as a literal filter so the
scan of the bank table can skip row groups by ``refresh_ts``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.contracts import BANK_FILE_CONTRACT, BANK_FILE_MAPPING
from refundline.context import RunContext, default_run, wall_clock
from refundline.operators.quality import assert_not_null, null_counts
from refundline.sinks.writers import empty_manifest, write_export, written_file_manifest
from refundline.sources.tables import Tables

EPOCH = _dt.datetime(1900, 1, 1)


def last_export_time(manifest: DataFrame, file_type: str = codes.FILE_BANK):
    """Greatest manifest time of the file type (any status), or None when nothing was exported."""
    row = manifest.filter(F.col("claim_file_type_cd") == file_type).agg(F.max("insert_ts").alias("t")).first()
    return row["t"] if row else None


def bookmark(manifest: DataFrame, file_type: str = codes.FILE_BANK,
             lag: _dt.timedelta = _dt.timedelta(minutes=codes.DEFAULT_EXPORT_LAG_MINUTES)) -> _dt.datetime:
    last = last_export_time(manifest, file_type)
    return EPOCH if last is None else last + lag


def changed_rows(bank: DataFrame, mark: _dt.datetime) -> DataFrame:
    """Bank rows refreshed strictly after the bookmark (NULL never qualifies)."""
    return bank.filter(F.col("refresh_ts") > wall_clock(mark))


def to_bank_file(bank: DataFrame, operation: str | None = None) -> DataFrame:
    """Bank rows in the 30-column partner layout, columns taken by name."""
    cols = []
    for out, src, typ in BANK_FILE_MAPPING:
        c = F.lit(operation) if (out == "RecordOperation" and operation) else F.col(src)
        cols.append(c.cast(typ).alias(out))
    return bank.select("bank_file_dtl_id", *cols, "refresh_ts")


def export_buckets(manifest: DataFrame, lag_minutes: int = codes.DEFAULT_EXPORT_LAG_MINUTES) -> DataFrame:
    """Per file type: files, completed files, last file time and the derived bookmark."""
    per_type = manifest.groupBy("claim_file_type_cd").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("claim_file_stus_cd") == codes.FILE_COMPLETED).alias("completed"),
        F.max("insert_ts").alias("last_insert_ts"),
    )
    return per_type.withColumn(
        "bookmark_ts",
        F.coalesce(
            F.col("last_insert_ts") + F.make_dt_interval(mins=F.lit(lag_minutes)),
            F.lit(codes.EPOCH_BOOKMARK).cast("timestamp_ntz"),
        ),
    )


def required_bank_columns(bank: DataFrame) -> DataFrame:
    """NULL counts of the bank file's required columns, in contract order."""
    file_rows = to_bank_file(bank)
    return null_counts(file_rows, list(BANK_FILE_CONTRACT.required))


# ------------------------------------------------- registered (spark, dir) jobs

def changed_since_last_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank rows changed since the last bank export, with the bookmark used."""
    t = Tables(spark, tables_dir)
    mark = bookmark(t.file_manifest)
    return changed_rows(t.bank_detail, mark).select(
        "bank_file_dtl_id", "payee_id", "refresh_ts", wall_clock(mark).alias("bookmark_ts")
    )


def bank_extract_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the incremental payee bank file."""
    t = Tables(spark, tables_dir)
    return to_bank_file(changed_rows(t.bank_detail, bookmark(t.file_manifest)))


def bank_extract_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the full payee bank snapshot, every operation 'A'."""
    return to_bank_file(Tables(spark, tables_dir).bank_detail, operation="A").drop("refresh_ts")


def last_export_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last file time, file counts and export bookmark per manifest file type."""
    return export_buckets(Tables(spark, tables_dir).file_manifest)


def assert_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the bank file's required columns."""
    return required_bank_columns(Tables(spark, tables_dir).bank_detail)


def publish_bank_extract(spark: SparkSession, tables_dir: str, out_root: str, snapshot: bool = False,
                         run: RunContext | None = None) -> DataFrame:
    """Write the payee bank file (incremental, or a full snapshot) and return its manifest; nothing when empty."""
    run = run or default_run()
    rows = bank_extract_snapshot(spark, tables_dir) if snapshot else bank_extract_incremental(spark, tables_dir).drop("refresh_ts")
    assert_not_null(rows, list(BANK_FILE_CONTRACT.required))
    if not write_export(rows, out_root, ["bank_file_dtl_id"], [name for name, _, _ in BANK_FILE_MAPPING]):
        return empty_manifest(spark, codes.FILE_BANK, run)
    return written_file_manifest(spark, out_root, (), codes.FILE_BANK, run)
