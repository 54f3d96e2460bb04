"""Inbound file readers and file-name rules.

Feeds arrive as Parquet claim files, fixed-width text, CSV and pipe-separated
files.  Every reader keeps the file each row came from and its position in it so
later steps can number, de-duplicate and account for rows per file.  Parquet
files give the position directly (``_metadata.row_index``); text files are
numbered from their splits (see ``number_text_lines``), so a large file is
still read by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from refundline import codes
from refundline.functions import col_of, map_code, parse_stamp
from refundline.operators.relational import bounded_broadcast

# Claim file names: SRC_ENV_yyyyMMdd.HHmmss.parquet.
CLAIM_FILE_PATTERN = r"^([A-Za-z0-9]+)_([A-Za-z0-9]+)_([0-9]{8})\.([0-9]{6})\.parquet$"
# Payment feedback file names: {prefix}_{env}_PaymentFeedback_{yyyyMMdd}_{HHmmss}.csv.
FEEDBACK_PREFIX = "pyfb"


def feedback_file_pattern(prefix: str = FEEDBACK_PREFIX) -> str:
    return rf"^{prefix}_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{{8}})_([0-9]{{6}})\.csv$"


FEEDBACK_FIELDS = ("payee_id", "failure_reason", "payment_type", "account_number", "routing_number", "hold_date", "release_date")
PRICE_FIELDS = (
    "ipay_year", "drug_id", "drug_name", "active_ingredient", "ndc_9", "ndc_cd", "xref_ndc_11", "mfp_eff_dt", "mfp_end_dt",
    "mfp_per_30", "mfp_per_unit", "mfp_per_pkg", "asof_dt", "type_of_update", "remarks",
)
# Stands for empty text while a line is parsed, which would make it NULL.
EMPTY_TEXT = "\x01"

# Negotiated price file stamp: the yyyyMMdd_HHmmss part of the name.
PRICE_FILE_STAMP = r"([0-9]{8})_([0-9]{6})"


def parse_claim_file_name(name: Column | str, sources: Mapping[str, str] = codes.SOURCE_CODES) -> dict[str, Column]:
    """Source, environment, sender time and source code of a claim file name.

    ``valid`` holds only when the whole name matches, the stamp is a real
    date and time and the source is listed.  Invalid names give NULL parts.
    """
    name = col_of(name)
    matches = name.rlike(CLAIM_FILE_PATTERN)
    src = F.regexp_extract(name, CLAIM_FILE_PATTERN, 1)
    env = F.regexp_extract(name, CLAIM_FILE_PATTERN, 2)
    stamp = F.concat(F.regexp_extract(name, CLAIM_FILE_PATTERN, 3), F.regexp_extract(name, CLAIM_FILE_PATTERN, 4))
    sender_ts = parse_stamp(stamp, "yyyyMMddHHmmss")
    code = map_code(src, sources)
    valid = F.coalesce(matches & sender_ts.isNotNull() & code.isNotNull(), F.lit(False))
    return {
        "src": F.when(valid, src),
        "env": F.when(valid, env),
        "sender_ts": F.when(valid, sender_ts),
        "data_src_cd": F.when(valid, code),
        "valid": valid,
    }


def source_of_file_name(name: Column | str) -> Column:
    """Text before the first underscore, or the whole name when there is none."""
    return F.substring_index(col_of(name), "_", 1)


def gate_file_names(files: DataFrame, name_col: str, pattern: str) -> DataFrame:
    """Tag each file name as accepted or rejected by a naming pattern (case-sensitive)."""
    return files.withColumn("accepted", F.coalesce(F.col(name_col).rlike(pattern), F.lit(False)))


def read_claim_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parquet claim files with the schema from their footers, plus file name and row position.

    Files whose rows carry their own ``file_row_num`` keep it.
    """
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    position = "file_row_num" if "file_row_num" in df.columns else "_metadata.row_index"
    return df.select(
        F.col("_metadata.file_name").alias("src_file_name"),
        F.col(position).alias("file_row_num"),
        *[F.col(c) for c in df.columns if c != "file_row_num"],
    )


def number_text_lines(raw: DataFrame, line_col: str = "value", name_col: str | None = None) -> DataFrame:
    """(file_name, line_num 1-based, line) for a text scan that still has its file metadata.

    ``file_name`` is the file's own name, or the column ``name_col`` when the
    caller names files otherwise (e.g. by their folder).  Numbering must
    start straight from the scan, before any filter, join or shuffle.

    A file may be cut into several splits read by different tasks.  Rows are
    tagged, straight off the scan, with their split (file path and block
    start) and ``monotonically_increasing_id``, which is consecutive within a
    task and so within a split.  A small per-split table (one row per split:
    row count and first id) gives each split its offset in the file by a
    running sum over the file's splits; a row's line number is its split's
    offset plus its distance from the split's first id.  No task ever holds
    more than its own split.
    """
    tagged = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col(name_col or "_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col(line_col).alias("line"),
    )
    splits = tagged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    by_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(by_file), F.lit(0)).alias("_offset"))
    numbered = tagged.join(bounded_broadcast(offsets), ["_path", "_block"], "inner")
    return numbered.select(
        "file_name", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("line_num"), "line"
    )


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as (file_name, line_num 1-based, line), read split by split."""
    return number_text_lines(spark.read.format("text").load(paths))


def read_csv_feed(spark: SparkSession, paths: str | list[str], names: Sequence[str], sep: str = ",") -> DataFrame:
    """A CSV feed with a header row: file name, line number and every column as text, named by position.

    Text comes as it stands in the file, blanks and leading zeros included.  An
    empty field is NULL and an empty pair of quotes is empty text.  Quotes inside a
    quoted field are doubled; a field can't hold a line end.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    fields = F.from_csv("line", schema.simpleString()[7:-1].replace(":", " "), {"sep": sep, "escape": '"', "emptyValue": EMPTY_TEXT})
    rows = read_text_lines(spark, paths).filter("line_num > 1").withColumn("_fields", fields)
    text = lambda c: F.when(c == EMPTY_TEXT, "").otherwise(c)
    return rows.select("file_name", "line_num", *[text(F.col(f"_fields.{n}")).alias(n) for n in names])


def read_psv_feed(spark: SparkSession, paths: str | list[str], names: Sequence[str]) -> DataFrame:
    """A pipe-separated feed with a header row, read like a CSV feed."""
    return read_csv_feed(spark, paths, names, "|")


def discover_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List an inbox (path, name, size, modification time) without reading contents."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(root)
    return df.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )
