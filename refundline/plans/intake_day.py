"""A day's claim files taken all the way to stored claims with drug, manufacturer and refund, ready for triage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.operators.lineage import materialize
from refundline.plans.claim_intake import (
    DEFAULT_START_ID, OUTCOME_ACCEPTED, accepted_error_codes, next_sequence_value, normalize, outcome_counts, quarantined_rows, tag_rows,
)
from refundline.plans.claim_state import CLAIM_KEY
from refundline.plans.messages import outbox
from refundline.plans.prices import newest_good_file
from refundline.plans.refunds import with_refund
from refundline.sinks.versions import Versions
from refundline.sinks.writers import write_quarantine
from refundline.sources.tables import Tables

PRICING = ("wac_amt", "mfp_amt", "sdra_amt")


def typed_claims(tagged: DataFrame, drug_product: DataFrame, wholesale: DataFrame, negotiated: DataFrame) -> DataFrame:
    """Accepted feed rows as typed claims with drug, manufacturer and refund; what is unknown is NULL and drops nothing."""
    accepted = tagged.filter(F.col("outcome") == OUTCOME_ACCEPTED)
    key = [*CLAIM_KEY, "internal_claim_num"]
    # Typing reads one row at a time, so the claim key stays beside its record.
    typed = normalize(accepted, keep=key).drop("file_row_num")
    products = drug_product.groupBy("ndc_cd").agg(F.min(F.struct("drug_id", "mfr_id")).alias("_product"))
    known = typed.join(products, "ndc_cd", "left").withColumns({"drug_id": F.col("_product.drug_id"), "mfr_id": F.col("_product.mfr_id")})
    return with_refund(known.drop("_product"), wholesale, negotiated).withColumn("claim_loctn_cd", F.lit(codes.LOC_INGESTED))


def store_intake_day(feed: DataFrame, drug_product: DataFrame, wholesale: DataFrame, negotiated: DataFrame, out_root: str, day: str,
                     start_id: int = DEFAULT_START_ID) -> DataFrame:
    """Store a day's claim files below ``out_root`` in one step, unless ``day`` has been stored; returns the next free claim id.

    Writes the tables ``claims``, ``claim_error_codes`` and ``claim_pricing``,
    ``quarantine`` (rows set aside, as CSV), ``files`` (each file's counts and
    disposition) and ``outbox`` (one message per stored claim).
    """
    spark, versions = feed.sparkSession, Versions(feed.sparkSession, out_root)
    if not versions.applied(day):
        folder, tagged = versions.new_folder(), materialize(tag_rows(feed, start_id))
        place = lambda name: os.path.join(folder, name)
        claims = materialize(typed_claims(tagged, drug_product, wholesale, negotiated))
        claims.drop(*PRICING).write.parquet(place("claims"))
        claims.select(*CLAIM_KEY, "internal_claim_num", *PRICING).write.parquet(place("claim_pricing"))
        accepted_error_codes(tagged).write.parquet(place("claim_error_codes"))
        write_quarantine(quarantined_rows(tagged), place("quarantine"))
        outcome_counts(tagged).write.parquet(place("files"))
        outbox(claims).write.parquet(place("outbox"))
        next_sequence_value(tagged, start_id).write.parquet(place("next_id"))
        versions.switch(folder, day)
    return spark.read.parquet(os.path.join(versions.current(), "next_id"))


# ------------------------------------------------- registered (spark, dir) jobs

def run_intake_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted claims of the day's files with drug, manufacturer and refund amount."""
    t = Tables(spark, tables_dir)
    claims = typed_claims(materialize(tag_rows(t.claim_feed)), t.drug_product, t.wholesale_price, newest_good_file(t.price_list))
    return claims.select(*CLAIM_KEY, "internal_claim_num", "srvc_dt", "ndc_cd", "quantity_dispensed", "drug_id", "mfr_id", *PRICING, "claim_loctn_cd")
