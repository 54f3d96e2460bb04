"""Triage of newly ingested claims: ready for a notice to the manufacturer, or what is missing.

Each claim earns a message for everything that is wrong, or the one that says it is
ready.  A mapping table, read when the job runs, gives the location that a message
leads to.  Notices are selected by the location of the "ready" message, so a changed
table moves claims elsewhere without a change of code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.context import RunContext
from refundline.functions import text_as_number
from refundline.operators.mutations import replace_rows, update_by_key
from refundline.plans.claim_state import CLAIM_KEY
from refundline.plans.refunds import claim_pricing_rows
from refundline.sources.tables import Tables

READY, UNKNOWN_MANUFACTURER, NO_WHOLESALE, NO_NEGOTIATED, NOT_ENROLLED, NO_BANK = "001", "002", "003", "004", "005", "006"
ENROLLED = "ENROLLED"


def message_locations(spark: SparkSession, mapping=codes.TRIAGE_LOCATIONS) -> DataFrame:
    """The mapping table (claim_msg_cd, claim_loctn_cd) from message to location."""
    return spark.createDataFrame(list(mapping.items()), "claim_msg_cd string, claim_loctn_cd string")


def triaged(claim: DataFrame, pricing: DataFrame, drug_product: DataFrame, bank: DataFrame, locations: DataFrame,
            at: str = codes.LOC_INGESTED) -> DataFrame:
    """One row per claim at ``at`` and message it earns, with the claim's new location and whether it is ready.

    A claim is ready if all its messages lead to the location of the "ready"
    message.  Otherwise the lowest message that leads elsewhere decides.
    """
    known_mfr = drug_product.select(F.col("mfr_id").alias("_mfr"), F.lit(True).alias("_known_mfr")).filter("_mfr IS NOT NULL").distinct()
    payees = bank.select(F.col("payee_id").alias("_payee"), F.lit(True).alias("_known_payee")).filter("_payee IS NOT NULL").distinct()
    claims = claim_pricing_rows(claim.filter(F.col("claim_loctn_cd") == at), pricing, ["wac_amt", "mfp_amt"])
    claims = claims.join(known_mfr, text_as_number("mfr_id") == F.col("_mfr"), "left").join(payees, F.col("payee_id") == F.col("_payee"), "left")
    faults = {
        UNKNOWN_MANUFACTURER: F.col("_known_mfr").isNull(),
        NO_WHOLESALE: F.col("wac_amt").isNull(),
        NO_NEGOTIATED: F.col("mfp_amt").isNull(),
        NOT_ENROLLED: ~F.coalesce(F.col("de_enrollment_stus") == ENROLLED, F.lit(False)),
        NO_BANK: F.col("_known_payee").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(code)) for code, wrong in faults.items()]))
    messages = F.when(F.size(found) == 0, F.array(F.lit(READY))).otherwise(found)
    # One value for the job: the mapping has one row per message code.
    places = locations.agg(F.map_from_entries(F.collect_list(F.struct("claim_msg_cd", "claim_loctn_cd")))).scalar()
    judged = claims.select(*CLAIM_KEY, "internal_claim_num", messages.alias("messages"), places.alias("places"))
    ready = F.col("places")[READY]
    elsewhere = F.filter("messages", lambda m: ~F.coalesce(F.try_element_at("places", m).eqNullSafe(ready), F.lit(False)))
    judged = judged.withColumn("elsewhere", elsewhere).withColumn("notice_ready", F.size("elsewhere") == 0)
    target = F.when(F.col("notice_ready"), ready).otherwise(F.try_element_at("places", F.get("elsewhere", F.lit(0))))
    return judged.select(*CLAIM_KEY, "internal_claim_num", F.explode("messages").alias("claim_msg_cd"), target.alias("new_loctn_cd"), "notice_ready")


def apply_triage(claim: DataFrame, messages: DataFrame, verdicts: DataFrame, run: RunContext) -> tuple[DataFrame, DataFrame]:
    """The next claim table and the next table of current messages after triage.

    Claims move to their new location, if the mapping has one, and their messages are replaced.
    """
    moves = verdicts.filter("new_loctn_cd IS NOT NULL").select(*CLAIM_KEY, F.col("new_loctn_cd").alias("claim_loctn_cd")).distinct()
    audit = {"update_user_id": run.user_col(), "update_ts": run.local_ts_col()}
    current = verdicts.select(*CLAIM_KEY, "internal_claim_num", "claim_msg_cd", run.user_col().alias("insert_user_id"),
                              run.local_ts_col().alias("insert_ts"))
    return update_by_key(claim, moves, CLAIM_KEY, audit), replace_rows(messages, current, CLAIM_KEY)


def notice_ready(claim: DataFrame, locations: DataFrame) -> DataFrame:
    """Claims at the location that the "ready" message leads to now."""
    place = locations.filter(F.col("claim_msg_cd") == READY).select("claim_loctn_cd").distinct()
    return claim.join(place, "claim_loctn_cd", "left_semi").select(*claim.columns)


# ------------------------------------------------- registered (spark, dir) jobs

def triage_new_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, new location and readiness of every newly ingested claim."""
    t = Tables(spark, tables_dir)
    return triaged(t.claim, t.claim_pricing, t.drug_product, t.bank_detail, message_locations(spark))
