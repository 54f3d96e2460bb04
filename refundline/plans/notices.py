"""The daily notice run: new, resend and error notices to each manufacturer.

Each partner (manufacturer ID and drug) receives one file per run.  Rows are
ordered inside a file by provider ID (NULL last), claim number and received
date; process dates missing on a row are filled from the previous row in that
order.  Rows that miss a strictly required value, or belong to no roster
partner, are withheld.  Partners without rows get one heartbeat row, and those
whose rows are all withheld an empty file, so every partner receives a file.  The run also yields the state changes it
causes: claim routing by message code, first-notice dates, errors marked as
reported and queue messages for claims that need no response.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.context import RunContext, default_run
from refundline.contracts import HEARTBEAT_CONTRACT
from refundline.functions import json_array_of, json_object, map_code
from refundline.operators.lineage import materialize
from refundline.operators.relational import bounded_broadcast
from refundline.operators.sequence import running_values
from refundline.plans.claim_state import CLAIM_KEY, one_per_claim, partner_refs
from refundline.plans.notice_rows import (
    FILE_COLUMNS, KIND_ERROR, KIND_HEARTBEAT, KIND_NEW, KIND_RESEND, NOTICE_COLUMNS, PARTNER,
    claim_side, default_mapping, manufacturers, pricing_rows, public, strict_violation, to_notice_rows,
)
from refundline.plans.responses import latest_responses, latest_unsent_errors, unsent_errors
from refundline.plans.partners import NOTICE_KIND, file_names, partner_of_path
from refundline.sinks.writers import (
    partner_folder, write_empty_files, write_named_partner_files, write_partner_files, write_quarantine, written_file_manifest,
)
from refundline.sources.tables import Tables

RESPONSE_PAYLOAD = [
    "mra_received_dt", "mra_received_id", "mra_pm_yn", "mra_rfnd_calc_mthd_cd", "mra_rfnd_amt",
    "mra_rfnd_dt", "mra_rfnd_ts", "mra_stus_cd", *[f"mra_error_cd_{i}" for i in range(1, 11)],
]


def _with_location(df: DataFrame) -> DataFrame:
    return df.withColumn("_loctn", F.col("claim_loctn_cd"))


def new_notices(claim: DataFrame, pricing: DataFrame, drug_product: DataFrame, run: RunContext) -> DataFrame:
    """Notice rows for claims newly at location 011."""
    side = _with_location(claim_side(claim, pricing, [codes.LOC_NEW], drug_product))
    m = default_mapping(run.run_date_col())
    m["PROCESS_DT"] = F.coalesce(F.col("mrn_process_dt"), run.run_date_col())
    return to_notice_rows(side, m, KIND_NEW, keep=("_loctn",))


def latest_response_rows(responses: DataFrame) -> DataFrame:
    return latest_responses(responses, RESPONSE_PAYLOAD).drop("n_responses")


def resend_notices_of(claim: DataFrame, pricing: DataFrame, responses: DataFrame, drug_product: DataFrame) -> DataFrame:
    """Resend rows (transaction 090) for claims at 012, with their latest response's error codes."""
    side = _with_location(claim_side(claim, pricing, [codes.LOC_RESEND], drug_product))
    latest = latest_response_rows(responses)
    side = side.join(
        latest, (F.col("received_dt") == F.col("claim_received_dt")) & (F.col("received_id") == F.col("claim_received_id")), "inner"
    )
    m = default_mapping(F.lit(None))
    m["TRANSACTION_CD"] = F.lit(codes.TXN_RESEND)
    for i in range(1, 11):
        m[f"MRA_ERR_CD_{i}"] = F.col(f"mra_error_cd_{i}")
    return to_notice_rows(side, m, KIND_RESEND, keep=("_loctn",))


def error_notices_of(errors: DataFrame, manifest: DataFrame, claim: DataFrame, pricing: DataFrame,
                     drug_product: DataFrame) -> DataFrame:
    """The newest unsent error per claim number, addressed to the manufacturer of its response file.

    Claims and prices are cut down to those with an unsent error before anything sorts or groups them.
    """
    latest = latest_unsent_errors(errors).select(
        F.col("internal_claim_num").alias("_e_icn"),
        F.col("claim_received_dt").alias("_e_dt"),
        F.col("claim_received_id").alias("_e_id"),
        F.col("claim_file_metadata_id").alias("_e_file"),
        F.col("mra_error_cd").alias("_e_code"),
    )
    files = manifest.select(
        F.col("claim_file_metadata_id").alias("_e_file"), F.col("mfr_id").alias("_m_mfr"), F.col("drug_id").alias("_m_drug")
    )
    addressed = latest.join(files, "_e_file", "inner")
    mfrs = bounded_broadcast(manufacturers(drug_product).withColumnRenamed("mfr_id", "_m_mfr"))
    addressed = addressed.join(mfrs, "_m_mfr", "left")
    wanted = unsent_errors(errors).select(F.col("claim_received_dt").alias("received_dt"), F.col("claim_received_id").alias("received_id"))
    claim, pricing = (rows.join(wanted, ["received_dt", "received_id"], "left_semi").select(*rows.columns) for rows in (claim, pricing))
    claims = one_per_claim(claim).join(pricing_rows(pricing), list(CLAIM_KEY), "left")
    side = addressed.join(
        claims, (F.col("_e_dt") == F.col("received_dt")) & (F.col("_e_id") == F.col("received_id")), "left"
    )
    side = _with_location(side)
    m = default_mapping(F.lit(None))
    m.update({
        "ICN": F.col("_e_icn"),
        "RECEIVED_DT": F.col("_e_dt"),
        "RECEIVED_ID": F.col("_e_id"),
        "TRANSACTION_CD": F.lit(codes.TXN_RESEND),
        "MRA_ERR_CD_1": F.col("_e_code"),
        "MANUFACTURER_ID": F.col("_m_mfr"),
        "DRUG_ID": F.col("_m_drug"),
        "MFR_REF_ID": F.col("_mfr_ref_id"),
        "MANUFACTURER_NAME": F.col("_mfr_name_min"),
    })
    return to_notice_rows(side, m, KIND_ERROR, keep=("_loctn",))


def missing_partners_of(notices: DataFrame, drug_product: DataFrame) -> DataFrame:
    """Roster partners with no notice row, matched on manufacturer ID and drug."""
    present = notices.select(F.col("MANUFACTURER_ID").alias("mfr_id"), F.col("DRUG_ID").alias("drug_id")).filter(
        F.col("mfr_id").isNotNull() & F.col("drug_id").isNotNull()
    ).distinct()
    return partner_refs(drug_product).join(present, ["mfr_id", "drug_id"], "left_anti")


def heartbeats_of(missing: DataFrame, run: RunContext) -> DataFrame:
    """One placeholder row (transaction 099) per idle partner."""
    m = {
        "ICN": F.lit(codes.HEARTBEAT_ICN),
        "XREF_ICN": F.lit(codes.HEARTBEAT_ICN),
        "PROCESS_DT": run.run_date_col(),
        "TRANSACTION_CD": F.lit(codes.TXN_HEARTBEAT),
        "MANUFACTURER_ID": F.col("mfr_id"),
        "MFR_REF_ID": F.col("mfr_ref_id"),
        "DRUG_ID": F.col("drug_id"),
        "MANUFACTURER_NAME": F.col("mfr_name"),
    }
    return to_notice_rows(missing.withColumn("_loctn", F.lit(None).cast("string")), m, KIND_HEARTBEAT, keep=("_loctn",))


class NoticeInputs:
    """The stored tables a notice run reads, and the run it belongs to."""

    def __init__(self, claim, pricing, responses, errors, manifest, drug_product, run: RunContext):
        self.claim, self.pricing, self.responses = claim, pricing, responses
        self.errors, self.manifest, self.drug_product, self.run = errors, manifest, drug_product, run

    @staticmethod
    def read(spark: SparkSession, tables_dir: str, run: RunContext | None = None) -> "NoticeInputs":
        t = Tables(spark, tables_dir)
        return NoticeInputs(t.claim, t.claim_pricing, t.claim_response, t.response_error, t.file_manifest,
                            t.drug_product, run or default_run())

    def new(self) -> DataFrame:
        return new_notices(self.claim, self.pricing, self.drug_product, self.run)

    def resend(self) -> DataFrame:
        return resend_notices_of(self.claim, self.pricing, self.responses, self.drug_product)

    def error(self) -> DataFrame:
        return error_notices_of(self.errors, self.manifest, self.claim, self.pricing, self.drug_product)

    def notices(self) -> DataFrame:
        return self.new().unionByName(self.resend()).unionByName(self.error())

    def missing(self) -> DataFrame:
        return missing_partners_of(self.notices(), self.drug_product)

    def heartbeats(self) -> DataFrame:
        return heartbeats_of(self.missing(), self.run)


def in_file_order(rows: DataFrame, **values: tuple[str, str]) -> DataFrame:
    """Number rows inside each partner file (file_seq) and add further running values in the same order."""
    order = ["_no_provider", "SRVC_PRVDR_ID", "ICN", "RECEIVED_DT", "TRANSACTION_CD", "_kind"]
    keyed = rows.withColumns({"_no_provider": F.col("SRVC_PRVDR_ID").isNull(), "_one": F.lit(1)})
    arranged = running_values(keyed, order, {"file_seq": ("sum", "_one"), **values}, list(PARTNER))
    return arranged.withColumn("file_seq", F.col("file_seq").cast("int")).drop("_no_provider", "_one")


def arrange_files(rows: DataFrame) -> DataFrame:
    """Number rows inside each partner file and fill missing process dates from the previous row."""
    filled = in_file_order(rows, _filled_dt=("last", "PROCESS_DT"))
    return filled.withColumn("PROCESS_DT", F.col("_filled_dt")).drop("_filled_dt")


def notice_run_rows(inputs: NoticeInputs, needs_response: Sequence[str] = codes.NEEDS_RESPONSE) -> DataFrame:
    """All rows of the run before withholding, with file_seq, next_msg_cd and a withheld flag."""
    notices = materialize(inputs.notices())
    missing = missing_partners_of(notices, inputs.drug_product)
    rows = notices.unionByName(heartbeats_of(missing, inputs.run))
    arranged = arrange_files(rows)
    partners = bounded_broadcast(
        partner_refs(inputs.drug_product).select(
            F.col("mfr_id").alias("_p_mfr"), F.col("drug_id").alias("_p_drug"), F.lit(True).alias("_is_partner")
        )
    )
    arranged = arranged.join(
        partners, (F.col("MANUFACTURER_ID") == F.col("_p_mfr")) & (F.col("DRUG_ID") == F.col("_p_drug")), "left"
    ).drop("_p_mfr", "_p_drug")
    kind = F.col("_kind")
    withheld = ((kind != KIND_HEARTBEAT) & strict_violation()) | F.col("_is_partner").isNull()
    routed = kind.isin(KIND_NEW, KIND_RESEND)
    next_msg = F.when(
        routed,
        F.when(F.coalesce(F.col("TRANSACTION_CD").isin(list(needs_response)), F.lit(False)), F.lit(codes.MSG_RESPONSE_NEEDED))
        .otherwise(F.lit(codes.MSG_NO_RESPONSE)),
    )
    return arranged.withColumn("next_msg_cd", next_msg).withColumn("_withheld", withheld).drop("_is_partner")


def written(run_rows: DataFrame) -> DataFrame:
    return run_rows.filter(~F.col("_withheld"))


def file_counts(run_rows: DataFrame, drug_product: DataFrame, run: RunContext, file_type: str = codes.FILE_NOTICE) -> DataFrame:
    """Manifest rows: one per roster partner file with the number of rows written to it."""
    counts = written(run_rows).groupBy(F.col("MANUFACTURER_ID").alias("mfr_id"), F.col("DRUG_ID").alias("drug_id")).agg(
        F.count(F.lit(1)).alias("file_rec_cnt")
    )
    roster = partner_refs(drug_product).select("mfr_id", "drug_id")
    return roster.join(counts, ["mfr_id", "drug_id"], "left").select(
        "mfr_id", "drug_id", F.lit(file_type).alias("claim_file_type_cd"),
        F.coalesce("file_rec_cnt", F.lit(0)).cast("bigint").alias("file_rec_cnt"),
        F.lit(codes.FILE_COMPLETED).alias("claim_file_stus_cd"), run.user_col().alias("insert_user_id"),
    )


def contract_report(run_rows: DataFrame) -> DataFrame:
    """Per partner file: which contract applies (relaxed when it holds a heartbeat) and its bad rows."""
    relaxed_bad = F.lit(False)
    for c in HEARTBEAT_CONTRACT.required:
        relaxed_bad = relaxed_bad | F.col(c).isNull()
    per_file = run_rows.groupBy(*PARTNER).agg(
        F.max(F.coalesce(F.col("TRANSACTION_CD") == codes.TXN_HEARTBEAT, F.lit(False))).alias("_relaxed"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(strict_violation()).alias("_strict_bad"),
        F.count_if(relaxed_bad).alias("_relaxed_bad"),
    )
    return per_file.select(
        *PARTNER,
        F.when(F.col("_relaxed"), F.lit("relaxed")).otherwise(F.lit("strict")).alias("contract"),
        "rows",
        F.when(F.col("_relaxed"), F.col("_relaxed_bad")).otherwise(F.col("_strict_bad")).alias("bad_rows"),
    )


def resolution_messages_of(new_and_resend: DataFrame, needs_response: Sequence[str] = codes.NEEDS_RESPONSE) -> DataFrame:
    """One queue message per claim and transaction that needs no manufacturer response.

    Rows without a transaction code have no key to drop repeats by and get none.
    """
    txn = F.col("TRANSACTION_CD")
    rows = new_and_resend.filter(~txn.isin(list(needs_response)))
    body = json_object(
        F.lit(-1).alias("mra_received_id"),
        F.lit(None).cast("date").alias("mra_received_dt"),
        F.col("RECEIVED_ID").alias("claim_received_id"),
        F.col("RECEIVED_DT").alias("claim_received_dt"),
        F.col("ICN").alias("internal_claim_num"),
        F.lit(-1).alias("claim_file_metadata_id"),
    )
    keyed = rows.select(F.concat(F.col("ICN"), F.lit("-"), txn).alias("dedup_id"), body.alias("body"))
    return keyed.groupBy("dedup_id").agg(F.min("body").alias("body"))


def routing(run_rows: DataFrame, message_locations=codes.MESSAGE_LOCATIONS) -> DataFrame:
    """Claims the run routes (written new and resend rows): old location, message, new location."""
    routed = written(run_rows).filter(F.col("_kind").isin(KIND_NEW, KIND_RESEND))
    target = map_code("next_msg_cd", message_locations)
    return routed.select(
        F.col("RECEIVED_DT").alias("received_dt"),
        F.col("RECEIVED_ID").alias("received_id"),
        F.col("ICN").alias("internal_claim_num"),
        F.col("_loctn").alias("old_loctn_cd"),
        F.col("next_msg_cd").alias("claim_msg_cd"),
        F.coalesce(target, F.col("_loctn")).alias("new_loctn_cd"),
        target.isNotNull().alias("moved"),
    ).dropDuplicates(["received_dt", "received_id"])


def first_notice_dates(claim: DataFrame, run_rows: DataFrame, run: RunContext) -> DataFrame:
    """Each claim's first notice date: kept when set, else the run date when the run sent it."""
    sent = written(run_rows).filter(F.col("_kind").isin(KIND_NEW, KIND_RESEND)).select(
        F.col("RECEIVED_DT").alias("received_dt"), F.col("RECEIVED_ID").alias("received_id"), F.lit(True).alias("_sent")
    ).distinct()
    claims = one_per_claim(claim).select(*CLAIM_KEY, "mrn_process_dt")
    return claims.join(sent, list(CLAIM_KEY), "left").select(
        *CLAIM_KEY,
        F.coalesce(F.col("mrn_process_dt"), F.when(F.col("_sent"), run.run_date_col())).alias("mrn_process_dt"),
    )


def errors_marked_sent(errors: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Response errors with ``mrn_sent`` set where an error notice of the run reported the claim."""
    reported = written(run_rows).filter(F.col("_kind") == KIND_ERROR).select(
        F.col("ICN").alias("_reported"), F.lit(True).alias("_hit")
    ).distinct()
    marked = errors.join(reported, F.col("internal_claim_num") == F.col("_reported"), "left")
    return marked.select(
        "internal_claim_num", "claim_received_dt", "claim_received_id", "claim_file_metadata_id", "mra_error_cd",
        "insert_ts",
        F.when((F.col("mrn_sent") == F.lit(False)) & F.col("_hit").isNotNull(), F.lit(True))
        .otherwise(F.col("mrn_sent")).alias("mrn_sent"),
    )


# ------------------------------------------------- registered (spark, dir) jobs

def new_claim_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notice rows for claims newly at location 011."""
    return public(NoticeInputs.read(spark, tables_dir).new())


def resend_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resend notice rows for claims at location 012."""
    return public(NoticeInputs.read(spark, tables_dir).resend())


def error_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error notice rows for each claim's newest unsent response error."""
    return public(NoticeInputs.read(spark, tables_dir).error())


def missing_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster partners with no notice row in the run."""
    return NoticeInputs.read(spark, tables_dir).missing().select("mfr_id", "drug_id", "mfr_ref_id")


def heartbeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeat rows for idle partners."""
    return public(NoticeInputs.read(spark, tables_dir).heartbeats())


def notice_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written by the daily notice run, with file position and routing message."""
    rows = notice_run_rows(NoticeInputs.read(spark, tables_dir))
    return public(written(rows), ("file_seq", "next_msg_cd"))


def partner_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows of the notice run's partner files."""
    inputs = NoticeInputs.read(spark, tables_dir)
    return file_counts(notice_run_rows(inputs), inputs.drug_product, inputs.run)


def enforce_notice_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract check of every notice file (strict, or relaxed for heartbeat files)."""
    return contract_report(notice_run_rows(NoticeInputs.read(spark, tables_dir)))


def resolution_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue messages for notice claims that need no manufacturer response."""
    inputs = NoticeInputs.read(spark, tables_dir)
    return resolution_messages_of(inputs.new().unionByName(inputs.resend()))


def advance_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing of the claims the notice run sent."""
    return routing(notice_run_rows(NoticeInputs.read(spark, tables_dir)))


def set_first_notice_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First notice dates after the notice run."""
    inputs = NoticeInputs.read(spark, tables_dir)
    return first_notice_dates(inputs.claim, notice_run_rows(inputs), inputs.run)


def mark_errors_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response errors after the notice run marked the reported ones sent."""
    inputs = NoticeInputs.read(spark, tables_dir)
    return errors_marked_sent(inputs.errors, notice_run_rows(inputs))


__all__ = ["NOTICE_COLUMNS"]


# ------------------------------------------------------------ publishing

def partners_without_rows(run_rows: DataFrame, inputs: NoticeInputs) -> list[Row]:
    """Roster partners whose rows are all withheld; they get an empty file."""
    return file_counts(run_rows, inputs.drug_product, inputs.run).filter("file_rec_cnt = 0").select("mfr_id", "drug_id").collect()


def publish_notice_run(spark: SparkSession, tables_dir: str, out_root: str, run: RunContext | None = None) -> DataFrame:
    """Run the daily notices, write one folder of files per manufacturer and drug, and return the manifest.

    Rows go out in file order (``file_seq``); a large partner spans several
    part files whose name order is the file order, and a partner whose rows are
    all withheld gets one file without rows.  The manifest is read
    back from the files written, so it counts what was delivered.  Routing,
    first-notice dates and error marking are derived from the same run rows
    with ``routing``, ``first_notice_dates`` and ``errors_marked_sent``.
    """
    inputs = NoticeInputs.read(spark, tables_dir, run)
    run_rows = materialize(notice_run_rows(inputs))
    rows = public(written(run_rows), ("file_seq", "next_msg_cd"))
    write_partner_files(rows, out_root, list(PARTNER), [F.col("file_seq")])
    folders = [partner_folder(spark, dict(zip(PARTNER, p))) for p in partners_without_rows(run_rows, inputs)]
    write_empty_files(rows.drop(*PARTNER), [os.path.join(out_root, f, "part-00000-empty.parquet") for f in folders])
    return written_file_manifest(spark, out_root, list(PARTNER), codes.FILE_NOTICE, inputs.run)


def notice_history(routed: DataFrame, run: RunContext) -> DataFrame:
    """One location-history row per claim the notice run moved, with the message list as JSON."""
    return routed.filter("moved").select(
        "received_dt", "received_id", "internal_claim_num", "claim_msg_cd",
        F.col("new_loctn_cd").alias("claim_loctn_cd"), json_array_of("claim_msg_cd").alias("claim_msg_cd_json"),
        run.user_col().alias("insert_user_id"), run.local_ts_col().alias("insert_ts"),
    )


def run_daily_notices(spark: SparkSession, tables_dir: str, out_root: str, run: RunContext | None = None) -> DataFrame:
    """The whole daily notice job from one snapshot of the run rows; returns the manifest.

    Writes below ``out_root``:

    * ``files/mfr-{id}/mrn/{drug}/{ref}_{drug}_MRN_{env}_{stamp}.parquet``: one file per partner
      (numbered parts when a partner's file is split), rows in file order, none if all are withheld;
    * ``manifest``: one row per written file, type 004, COMPLETED;
    * ``quarantine``: withheld rows as CSV with a header, only when there are any;
    * ``claim_location`` and ``location_history``: routed claims and one history row per move;
    * ``first_notice_dates``: claims with their first notice date, set once;
    * ``response_errors``: response errors with reported ones marked sent;
    * ``outbox``: resolution messages for claims that need no response, as ``streaming.outbox`` sends them.

    Every output is derived from the same written copy of the run rows, so
    files, manifest and state changes agree.
    """
    inputs = NoticeInputs.read(spark, tables_dir, run)
    run = inputs.run
    run_rows = materialize(notice_run_rows(inputs))
    names = file_names(partner_refs(inputs.drug_product), run, NOTICE_KIND).collect()
    targets = {(str(r.mfr_id), r.drug_id): (r.folder, r.file_name) for r in names}
    files = os.path.join(out_root, "files")
    rows = public(written(run_rows), ("file_seq", "next_msg_cd"))
    write_named_partner_files(rows, os.path.join(out_root, "_staging"), files, list(PARTNER), "file_seq", FILE_COLUMNS, targets)
    empty = [targets[str(p.mfr_id), p.drug_id] for p in partners_without_rows(run_rows, inputs)]
    write_empty_files(rows.select(*FILE_COLUMNS), [os.path.join(files, folder, name) for folder, name in empty])
    manifest = written_file_manifest(spark, files, list(PARTNER), codes.FILE_NOTICE, run, path_keys=partner_of_path())
    manifest.write.parquet(os.path.join(out_root, "manifest"))
    write_quarantine(public(run_rows.filter("_withheld"), ("file_seq",)), os.path.join(out_root, "quarantine"))
    routed = materialize(routing(run_rows))
    routed.write.parquet(os.path.join(out_root, "claim_location"))
    notice_history(routed, run).write.parquet(os.path.join(out_root, "location_history"))
    first_notice_dates(inputs.claim, run_rows, run).write.parquet(os.path.join(out_root, "first_notice_dates"))
    errors_marked_sent(inputs.errors, run_rows).write.parquet(os.path.join(out_root, "response_errors"))
    resolved = written(run_rows).filter(F.col("_kind").isin(KIND_NEW, KIND_RESEND) & (F.col("next_msg_cd") == codes.MSG_NO_RESPONSE))
    queued = resolution_messages_of(resolved).withColumn("queued_ts", F.lit(run.instant))
    queued.write.parquet(os.path.join(out_root, "outbox"))
    return spark.read.parquet(os.path.join(out_root, "manifest"))
