"""Partner roster and partner file naming.

A partner is a (manufacturer ID, drug) pair of the product table.  Names do
not identify partners (one manufacturer is spelled two ways); IDs do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundline.context import RunContext, default_run
from refundline.plans.claim_state import partner_refs
from refundline.sources.tables import Tables

NOTICE_KIND = "MRN"
RECEIPT_KIND = "MRR"


def roster(drug_product: DataFrame) -> DataFrame:
    """Partners ordered by numeric manufacturer ID, then drug, numbered from 1.

    The roster is bounded by the product table (one row per manufacturer and
    drug), so numbering it with one ordered window is cheap.
    """
    refs = partner_refs(drug_product)
    pos = F.row_number().over(Window.orderBy(F.col("mfr_id").asc_nulls_last(), F.col("drug_id").asc_nulls_last()))
    return refs.select("mfr_id", "drug_id", "mfr_ref_id", "mfr_name", pos.cast("int").alias("roster_pos"))


def file_names(partners: DataFrame, run: RunContext, kind: str = NOTICE_KIND) -> DataFrame:
    """Each partner's file name and folder, stamped with the run instant in the run zone."""
    stamp = F.lit(run.file_stamp)
    name = F.concat_ws("_", F.col("mfr_ref_id"), F.col("drug_id"), F.lit(kind), F.lit(run.env), stamp)
    return partners.select(
        "mfr_id",
        "drug_id",
        F.concat(name, F.lit(".parquet")).alias("file_name"),
        F.concat(F.lit("mfr-"), F.col("mfr_id").cast("string"), F.lit(f"/{kind.lower()}/"), F.col("drug_id"), F.lit("/")).alias("folder"),
        run.local_ts_col().alias("insert_ts"),
    )


def partner_of_path() -> list[Column]:
    """Manufacturer and drug of a partner file, read from the folders that ``file_names`` gives it."""
    path = F.url_decode(F.element_at(F.split("_metadata.file_path", "/mfr-"), -1))
    return [F.split_part(path, F.lit("/"), F.lit(1)).cast("bigint").alias("MANUFACTURER_ID"),
            F.split_part(path, F.lit("/"), F.lit(3)).alias("DRUG_ID")]


# ------------------------------------------------- registered (spark, dir) jobs

def partner_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manufacturer-and-drug partners ordered by numeric manufacturer ID."""
    return roster(Tables(spark, tables_dir).drug_product)


def notice_file_names(spark: SparkSession, tables_dir: str, run: RunContext | None = None) -> DataFrame:
    """Notice file name and folder of each partner for the run."""
    return file_names(partner_refs(Tables(spark, tables_dir).drug_product), run or default_run(), NOTICE_KIND)
