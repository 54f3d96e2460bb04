"""A whole day of claims: the notice, payment and receipt runs on one snapshot, committed together.

The three runs read the tables as they were in the morning, so their order doesn't
matter, and each claim is in one of them at most.  What they decided makes the next
claim table, the claims' current messages and their history.  All of it is written
beside the last day's and becomes valid in one step.  A day that is run again finds
itself committed and changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.context import RunContext, default_run
from refundline.functions import json_array_of, map_code
from refundline.operators.lineage import materialize
from refundline.operators.mutations import insert_if_absent, replace_rows, update_by_key
from refundline.plans.claim_state import CLAIM_KEY, one_per_claim
from refundline.plans.notices import run_daily_notices
from refundline.plans.payments import run_daily_payments
from refundline.plans.receipts import run_daily_receipts
from refundline.sinks.versions import Versions
from refundline.sources.tables import Tables

RUNS = {"notices": run_daily_notices, "payments": run_daily_payments, "receipts": run_daily_receipts}


def earned_messages(spark: SparkSession, day: str, message_locations=codes.MESSAGE_LOCATIONS) -> DataFrame:
    """The message that each claim earned in one of the day's runs, and the location it leads to (NULL: none)."""
    columns = [*CLAIM_KEY, "internal_claim_num", "claim_msg_cd"]
    tables = ("notices/claim_location", "payments/claim_messages", "receipts/claim_location")
    earned = [spark.read.parquet(os.path.join(day, t)).select(*columns) for t in tables]
    every = earned[0].union(earned[1]).union(earned[2]).filter("claim_msg_cd IS NOT NULL").distinct()
    return every.withColumn("claim_loctn_cd", map_code("claim_msg_cd", message_locations))


def next_claims(claim: DataFrame, earned: DataFrame, first_notices: DataFrame, run: RunContext) -> DataFrame:
    """The claim table after the day: moved claims with their location and audit stamp, first notice dates set once."""
    moves = earned.filter("claim_loctn_cd IS NOT NULL").select(*CLAIM_KEY, "claim_loctn_cd")
    moved = update_by_key(one_per_claim(claim), moves, CLAIM_KEY, {"update_user_id": run.user_col(), "update_ts": run.local_ts_col()})
    return update_by_key(moved, first_notices.select(*CLAIM_KEY, "mrn_process_dt"), CLAIM_KEY)


def commit_claim_day(spark: SparkSession, tables_dir: str, out_root: str, run: RunContext | None = None) -> Versions:
    """Run the day and commit it below ``out_root``, unless that has been done; returns the committed content.

    It holds the output of each run (``notices``, ``payments``, ``receipts``),
    with response errors and resolution messages in ``notices``, and the tables
    ``claim``, ``claim_messages`` and ``location_history``.  Messages and history
    of earlier days are carried on.
    """
    run = run or default_run()
    versions, name = Versions(spark, out_root), run.instant.isoformat()
    if versions.applied(name):
        return versions
    day = versions.new_folder()
    for kind, daily_run in RUNS.items():
        daily_run(spark, tables_dir, os.path.join(day, kind), run)
    earned = materialize(earned_messages(spark, day))
    first_notices = spark.read.parquet(os.path.join(day, "notices", "first_notice_dates"))
    claims = next_claims(Tables(spark, tables_dir).claim, earned, first_notices, run)
    claims.join(earned.select(*CLAIM_KEY, "claim_msg_cd"), list(CLAIM_KEY), "left").write.parquet(os.path.join(day, "claim"))

    stamped = earned.filter("claim_loctn_cd IS NOT NULL").select(
        *CLAIM_KEY, "internal_claim_num", "claim_msg_cd", "claim_loctn_cd", json_array_of("claim_msg_cd").alias("claim_msg_cd_json"),
        run.user_col().alias("insert_user_id"), run.local_ts_col().alias("insert_ts"))
    messages = stamped.drop("claim_loctn_cd", "claim_msg_cd_json")
    before = versions.current()
    if before:
        messages = replace_rows(versions.read("claim_messages"), messages, CLAIM_KEY)
        stamped = insert_if_absent(versions.read("location_history"), stamped, [*CLAIM_KEY, "claim_msg_cd", "insert_ts"])
    messages.write.parquet(os.path.join(day, "claim_messages"))
    stamped.write.parquet(os.path.join(day, "location_history"))
    versions.switch(day, name)
    return versions


def run_claim_day(spark: SparkSession, tables_dir: str, out_root: str, run: RunContext | None = None) -> DataFrame:
    """Commit the day's runs and return the claims as they leave them, with the message each earned."""
    return commit_claim_day(spark, tables_dir, out_root, run).read("claim").select(
        *CLAIM_KEY, "internal_claim_num", "claim_msg_cd", "claim_loctn_cd", "mrn_process_dt", "update_user_id", "update_ts")
