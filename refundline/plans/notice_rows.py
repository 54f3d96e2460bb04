"""Building partner notice rows (the 50-column contract plus routing columns).

New, resend, error and receipt notices share one column mapping from the
stored claim, its pricing row and (optionally) a manufacturer response; each
job overrides the few columns that differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundline import codes
from refundline.contracts import NOTICE_CONTRACT, NOTICE_ROW_COLUMNS
from refundline.functions import map_code, text_as_number
from refundline.operators.relational import bounded_broadcast
from refundline.plans.claim_state import CLAIM_KEY, one_per_claim

NOTICE_COLUMNS = [n for n, _ in NOTICE_ROW_COLUMNS]
# What a partner's file holds: the contract's columns, without those that route a row.
FILE_COLUMNS = [n for n, _ in NOTICE_CONTRACT.columns]
NOTICE_TYPES = dict(NOTICE_ROW_COLUMNS)
PARTNER = ("MANUFACTURER_ID", "DRUG_ID")

PRICING_COLUMNS = (
    "wac_amt", "mfp_amt", "sdra_amt", "prev_ndc_cd", "prev_rfnd_amt", "prev_rfnd_pymt_dt",
    "prev_quantity_dispensed", "prev_rfnd_calc_mthd_cd", "disb_amt", "pymt_category_cd", "paid_amt",
    "credit_applied", "credit_bal", "monies_paid", "mfr_820_trace_num", "mfr_820_pull_dt",
    "pymt_stus_dt", "sort_key",
)

# Kinds of notice rows, kept beside the contract columns while a run is built.
KIND_NEW = "new"
KIND_RESEND = "resend"
KIND_ERROR = "error"
KIND_HEARTBEAT = "heartbeat"
KIND_RECEIPT = "receipt"


def pricing_rows(pricing: DataFrame) -> DataFrame:
    """At most one pricing row per claim key, with a marker that it exists."""
    return pricing.dropDuplicates(list(CLAIM_KEY)).select(*CLAIM_KEY, *PRICING_COLUMNS, F.lit(True).alias("_has_pricing"))


def manufacturers(drug_product: DataFrame) -> DataFrame:
    """One row per manufacturer ID: its reference and the smallest spelling of its name."""
    return drug_product.groupBy("mfr_id").agg(
        F.min("mfr_ref_id").alias("_mfr_ref_id"), F.min("mfr_name").alias("_mfr_name_min")
    )


def claims_with_manufacturer(claims: DataFrame, drug_product: DataFrame) -> DataFrame:
    """Claims whose text manufacturer ID, read as a number, is a known manufacturer."""
    mfrs = bounded_broadcast(manufacturers(drug_product).withColumnRenamed("mfr_id", "_mfr_num"))
    return claims.withColumn("_mfr_num", text_as_number("mfr_id")).join(mfrs, "_mfr_num", "inner")


def claim_side(claim: DataFrame, pricing: DataFrame, locations: list[str], drug_product: DataFrame) -> DataFrame:
    """Claims at ``locations`` (one per key), their manufacturer, and their optional pricing row."""
    picked = one_per_claim(claim.filter(F.col("claim_loctn_cd").isin(locations)))
    with_mfr = claims_with_manufacturer(picked, drug_product)
    return with_mfr.join(pricing_rows(pricing), list(CLAIM_KEY), "left")


def default_mapping(run_date: Column) -> dict[str, Column]:
    """Notice columns taken from claim, pricing and manufacturer columns by name."""
    m: dict[str, Column] = {
        "ICN": F.col("internal_claim_num"),
        "XREF_ICN": F.col("xref_internal_claim_num"),
        "PROCESS_DT": F.col("mrn_process_dt"),
        "TRANSACTION_CD": F.col("mrn_txn_cd"),
        "MEDICARE_SRC_OF_COVERAGE": F.col("medicare_src_of_coverage"),
        "SRVC_DT": F.col("srvc_dt"),
        "RX_SRVC_REF_NUM": F.col("rx_srvc_ref_num"),
        "FILL_NUM": F.coalesce(F.col("fill_num"), F.lit(0)),
        "SRVC_PRVDR_ID_QUALIFIER": F.lit("01"),
        "SRVC_PRVDR_ID": F.col("srvc_npi_num").cast("string"),
        "PRESCRIBER_ID": F.col("prescriber_id"),
        "NDC_CD": F.col("ndc_cd"),
        "QUANTITY_DISPENSED": F.col("quantity_dispensed"),
        "DAYS_SUPPLY": F.col("days_supply"),
        "SEC_340B_IND": F.col("indicator_340b_yn"),
        "SUBMT_CONTRACT": F.col("orig_submitting_contract_num"),
        "WAC": F.col("wac_amt"),
        "MFP": F.col("mfp_amt"),
        "SDRA": F.col("sdra_amt"),
        "SRVC_PRVDR_PYMT_PREF": map_code("pymt_pref", codes.PAYMENT_PREF_CODES),
        "PREV_NDC_CD": F.col("prev_ndc_cd"),
        "PREV_PYMT_AMT": F.col("prev_rfnd_amt"),
        "PREV_PYMT_DT": F.col("prev_rfnd_pymt_dt"),
        "PREV_PYMT_QUANTITY": F.col("prev_quantity_dispensed"),
        "PREV_PYMT_MTHD_CD": F.col("prev_rfnd_calc_mthd_cd"),
        "RECEIVED_DT": F.col("received_dt"),
        "RECEIVED_ID": F.col("received_id"),
        "DRUG_ID": F.col("drug_id"),
        "MANUFACTURER_ID": F.col("_mfr_num"),
        "MFR_REF_ID": F.col("_mfr_ref_id"),
        "MANUFACTURER_NAME": F.col("mfr_name"),
    }
    return m


def response_mapping() -> dict[str, Column]:
    """Notice columns taken from the claim's latest manufacturer response."""
    m = {f"MRA_ERR_CD_{i}": F.col(f"mra_error_cd_{i}") for i in range(1, 11)}
    m.update({
        "PM_IND": F.col("mra_pm_yn"),
        "PYMT_MTHD_CD": F.col("mra_rfnd_calc_mthd_cd"),
        "PYMT_AMT": F.col("mra_rfnd_amt"),
        "PYMT_RPT_DT": F.col("mra_rfnd_dt"),
        "PYMT_RPT_TIME": F.col("mra_rfnd_ts"),
        "MRA_RECEIPT_DT": F.col("mra_received_dt"),
    })
    return m


def payment_result_mapping() -> dict[str, Column]:
    """Notice columns taken from the claim's payment result."""
    return {
        "PYMT_NET_AMT": F.col("paid_amt"),
        "PYMT_CREDIT": F.col("credit_applied"),
        "CREDIT_BAL": F.col("credit_bal"),
        "PYMT_MONIES": F.col("monies_paid"),
        "EFT_NUM": F.col("mfr_820_trace_num"),
        "EFT_DT": F.col("mfr_820_pull_dt"),
        "PYMT_PM_DT": F.col("pymt_stus_dt"),
        "SORT_KEY": F.col("sort_key"),
    }


def to_notice_rows(df: DataFrame, mapping: Mapping[str, Column], kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project to the notice row columns with contract types, unmapped columns NULL.

    Narrow integer columns (FILL_NUM, SORT_KEY) are tried rather than cast,
    and their wide values are kept in hidden columns so the contract check can
    tell a NULL from a value that does not fit.
    """
    cols = []
    for name in NOTICE_COLUMNS:
        typ = NOTICE_TYPES[name]
        expr = mapping.get(name)
        if expr is None:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif typ in ("tinyint", "smallint"):
            cols.append(expr.try_cast(typ).alias(name))
        else:
            cols.append(expr.cast(typ).alias(name))
    wide = [
        (mapping.get("FILL_NUM", F.lit(None))).cast("bigint").alias("_fill_wide"),
        (mapping.get("SORT_KEY", F.lit(None))).cast("bigint").alias("_sort_wide"),
    ]
    return df.select(*cols, *wide, F.lit(kind).alias("_kind"), *keep)


def public(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop the hidden working columns."""
    return rows.select(*NOTICE_COLUMNS, *extra)


def strict_violation(extra_required: tuple[str, ...] = ()) -> Column:
    """True when a row misses a strictly required value or holds a value that does not fit."""
    bad = F.lit(False)
    for c in NOTICE_CONTRACT.required + extra_required:
        bad = bad | F.col(c).isNull()
    bad = bad | (F.col("_fill_wide").isNotNull() & F.col("FILL_NUM").isNull())
    bad = bad | (F.col("_sort_wide").isNotNull() & F.col("SORT_KEY").isNull())
    return bad
