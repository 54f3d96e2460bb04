"""The daily receipt run: settled claims reported to their manufacturer.

Candidates are claims at 083 (paid, with a payment result) and 087 (not
paid) that have a known manufacturer, a payee, a pricing row and a latest
response.  Only complete candidates are sent, as transaction 200, one file
per partner; every sent claim moves to the location of its own message code
and gets one history row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.context import RunContext, default_run
from refundline.contracts import RECEIPT_REQUIRED
from refundline.functions import json_array_of, map_code
from refundline.operators.lineage import materialize
from refundline.operators.quality import missing_columns
from refundline.operators.relational import bounded_broadcast
from refundline.plans.claim_state import CLAIM_KEY, partner_refs
from refundline.plans.notice_rows import (
    FILE_COLUMNS, KIND_RECEIPT, NOTICE_COLUMNS, PARTNER, claim_side, default_mapping, payment_result_mapping, response_mapping,
    to_notice_rows,
)
from refundline.plans.notices import in_file_order, latest_response_rows
from refundline.plans.partners import RECEIPT_KIND, file_names, partner_of_path
from refundline.sinks.writers import (
    empty_manifest, write_named_partner_files, write_partner_files, write_quarantine, written_file_manifest,
)
from refundline.sources.tables import Tables

RECEIPT_LOCATIONS = [codes.LOC_RECEIPT_PAID, codes.LOC_RECEIPT_UNPAID]


def receipt_candidates(claim: DataFrame, pricing: DataFrame, responses: DataFrame, drug_product: DataFrame) -> DataFrame:
    """Claims at 083 or 087 with manufacturer, payee, pricing row and latest response."""
    side = claim_side(claim, pricing, RECEIPT_LOCATIONS, drug_product)
    side = side.filter(F.col("_has_pricing") & F.col("payee_id").isNotNull())
    latest = latest_response_rows(responses)
    return side.join(
        latest, (F.col("received_dt") == F.col("claim_received_dt")) & (F.col("received_id") == F.col("claim_received_id")), "inner"
    )


def missing_required(location_col: str = "claim_loctn_cd") -> F.Column:
    """Required values that are NULL, in order; sort_key counts only for paid receipts."""
    base = [c for c in RECEIPT_REQUIRED if c != "sort_key"]
    listed = missing_columns(base)
    sort_missing = F.when((F.col(location_col) == codes.LOC_RECEIPT_PAID) & F.col("sort_key").isNull(), F.array(F.lit("sort_key")))
    return F.concat(listed, F.coalesce(sort_missing, F.array().cast("array<string>")))


def completeness(candidates: DataFrame) -> DataFrame:
    return candidates.select(*CLAIM_KEY, "claim_loctn_cd", missing_required().alias("missing")).select(
        *CLAIM_KEY, "claim_loctn_cd", (F.size("missing") == 0).alias("complete"), "missing"
    )


def receipt_rows(candidates: DataFrame, run: RunContext) -> DataFrame:
    """Complete candidates as transaction 200 rows, numbered inside each partner file."""
    complete = candidates.filter(F.size(missing_required()) == 0)
    paid = F.col("claim_loctn_cd") == codes.LOC_RECEIPT_PAID
    m = default_mapping(run.run_date_col())
    m.update({"TRANSACTION_CD": F.lit(codes.TXN_RECEIPT), "PROCESS_DT": F.col("mrn_process_dt"), "CLAIM_FINAL_DT": run.run_date_col()})
    m.update(response_mapping())
    m.update({k: F.when(paid, v) for k, v in payment_result_mapping().items()})
    rows = to_notice_rows(complete.withColumn("_msg", map_code("claim_loctn_cd", codes.RECEIPT_MESSAGES)), m, KIND_RECEIPT,
                          keep=("_msg", "claim_loctn_cd"))
    return in_file_order(rows).withColumnRenamed("_msg", "next_msg_cd")


def history_rows(receipts: DataFrame, run: RunContext, message_locations=codes.MESSAGE_LOCATIONS) -> DataFrame:
    """One location-history row per claim the receipt run moved."""
    target = map_code("next_msg_cd", message_locations)
    moved = receipts.filter(target.isNotNull())
    return moved.select(
        F.col("RECEIVED_DT").alias("received_dt"), F.col("RECEIVED_ID").alias("received_id"),
        F.col("ICN").alias("internal_claim_num"), F.col("next_msg_cd").alias("claim_msg_cd"),
        target.alias("claim_loctn_cd"), json_array_of("next_msg_cd").alias("claim_msg_cd_json"),
        run.user_col().alias("insert_user_id"), run.local_ts_col().alias("insert_ts"),
    ).dropDuplicates(["received_dt", "received_id"])


class ReceiptInputs:
    def __init__(self, spark: SparkSession, tables_dir: str, run: RunContext | None = None):
        t = Tables(spark, tables_dir)
        self.claim, self.pricing, self.responses, self.drug_product = t.claim, t.claim_pricing, t.claim_response, t.drug_product
        self.run = run or default_run()

    def candidates(self) -> DataFrame:
        return receipt_candidates(self.claim, self.pricing, self.responses, self.drug_product)

    def rows(self) -> DataFrame:
        return receipt_rows(self.candidates(), self.run)


# ------------------------------------------------- registered (spark, dir) jobs

def receipt_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the daily receipt run with file position and routing message."""
    return ReceiptInputs(spark, tables_dir).rows().select(*NOTICE_COLUMNS, "file_seq", "next_msg_cd")


def require_complete_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt candidates with the required values they miss."""
    return completeness(ReceiptInputs(spark, tables_dir).candidates())


def append_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows for the claims the receipt run moves."""
    r = ReceiptInputs(spark, tables_dir)
    return history_rows(r.rows(), r.run)


def publish_receipt_run(spark: SparkSession, tables_dir: str, out_root: str, run: RunContext | None = None) -> DataFrame:
    """Run the daily receipts, write one folder of files per manufacturer and drug, and return the manifest.

    As for notices, rows go out in file order and the manifest is read back
    from the files written.
    """
    r = ReceiptInputs(spark, tables_dir, run)
    rows = materialize(r.rows()).select(*NOTICE_COLUMNS, "file_seq", "next_msg_cd")
    write_partner_files(rows, out_root, list(PARTNER), [F.col("file_seq")])
    return written_file_manifest(spark, out_root, list(PARTNER), codes.FILE_RECEIPT, r.run)


def run_daily_receipts(spark: SparkSession, tables_dir: str, out_root: str, run: RunContext | None = None) -> DataFrame:
    """The whole daily receipt job from one snapshot of the receipt rows; returns the manifest.

    Writes below ``out_root``: ``files/mfr-{id}/mrr/{drug}/{ref}_{drug}_MRR_{env}_{stamp}.parquet``
    (one file per partner with receipts), ``manifest`` (type 005), ``claim_location`` (every exported
    claim moved to the location of its own message code), ``location_history`` (one row per moved claim)
    and ``quarantine`` (rows whose manufacturer and drug is not a partner, when any).
    """
    r = ReceiptInputs(spark, tables_dir, run)
    run = r.run
    rows = materialize(r.rows())
    partners = partner_refs(r.drug_product)
    names = file_names(partners, run, RECEIPT_KIND).collect()
    targets = {(str(n.mfr_id), n.drug_id): (n.folder, n.file_name) for n in names}
    keys = partners.select(F.col("mfr_id").alias("MANUFACTURER_ID"), F.col("drug_id").alias("DRUG_ID"))
    deliverable = rows.join(bounded_broadcast(keys), list(PARTNER), "left_semi")
    files = os.path.join(out_root, "files")
    manifest_dir = os.path.join(out_root, "manifest")
    if deliverable.isEmpty():
        empty_manifest(spark, codes.FILE_RECEIPT, run).write.parquet(manifest_dir)
    else:
        out = deliverable.select(*NOTICE_COLUMNS, "file_seq", "next_msg_cd")
        write_named_partner_files(out, os.path.join(out_root, "_staging"), files, list(PARTNER), "file_seq", FILE_COLUMNS, targets)
        written_file_manifest(spark, files, list(PARTNER), codes.FILE_RECEIPT, run, path_keys=partner_of_path()).write.parquet(manifest_dir)
    write_quarantine(rows.join(bounded_broadcast(keys), list(PARTNER), "left_anti").select(*NOTICE_COLUMNS),
                     os.path.join(out_root, "quarantine"))
    target = map_code("next_msg_cd", codes.MESSAGE_LOCATIONS)
    deliverable.select(
        F.col("RECEIVED_DT").alias("received_dt"), F.col("RECEIVED_ID").alias("received_id"),
        F.col("ICN").alias("internal_claim_num"), F.col("claim_loctn_cd").alias("old_loctn_cd"),
        F.col("next_msg_cd").alias("claim_msg_cd"), F.coalesce(target, F.col("claim_loctn_cd")).alias("new_loctn_cd"),
        target.isNotNull().alias("moved"),
    ).write.parquet(os.path.join(out_root, "claim_location"))
    history_rows(deliverable, run).write.parquet(os.path.join(out_root, "location_history"))
    return spark.read.parquet(manifest_dir)
