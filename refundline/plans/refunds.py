"""Refund amounts: what each claim is owed, what was reported and paid, and what remains to be settled.

A refund is the difference between the wholesale and the negotiated unit price in
force on the service date, times the quantity.  The tables hold at most one pricing
row per claim, and repeated claim rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.context import RunContext
from refundline.functions import text_as_number
from refundline.operators.asof import latest_value, valid_value
from refundline.operators.mutations import update_by_key
from refundline.operators.sequence import running_values
from refundline.plans.claim_state import CLAIM_KEY, one_per_claim
from refundline.plans.prices import newest_good_file
from refundline.plans.reference_data import WHOLESALE_RECORD_TYPE
from refundline.plans.responses import RESPONSE_CLAIM_KEY, latest_responses
from refundline.sources.tables import Tables

AMOUNT = "decimal(38,2)"
# Stages of a refund, each from one date of a claim to the next.
STAGES = {"notice": ("received_dt", "mrn_process_dt"), "response": ("mrn_process_dt", "responded_dt"), "payment": ("responded_dt", "pymt_stus_dt")}


def with_refund(claims: DataFrame, wholesale: DataFrame, negotiated: DataFrame, record_type: str = WHOLESALE_RECORD_TYPE) -> DataFrame:
    """Add wac_amt, mfp_amt and sdra_amt to rows with ndc_cd, srvc_dt and quantity_dispensed.

    ``wholesale`` prices hold until the next one of the product; ``negotiated``
    prices hold from mfp_eff_dt to mfp_end_dt.  A missing price or value gives
    NULL and drops no row.  The product is exact before it is rounded to cents,
    halves away from zero.
    """
    quotes = wholesale.filter(F.col("ndc_rec_cd") == record_type)
    wac = latest_value(claims, quotes, "ndc_cd", "srvc_dt", "ndc_price_dt", "ndc_unit_amt", ["idr_updt_ts"])
    mfp = valid_value(claims, negotiated, "ndc_cd", "srvc_dt", "mfp_eff_dt", "mfp_end_dt", "mfp_per_unit", ["line_num"])
    prices = wac.join(mfp, ["ndc_cd", "srvc_dt"], "left").select(
        F.col("ndc_cd").alias("_ndc"), F.col("srvc_dt").alias("_dt"),
        F.col("ndc_unit_amt").cast("decimal(13,5)").alias("wac_amt"), F.col("mfp_per_unit").cast("decimal(14,6)").alias("mfp_amt"))
    priced = claims.join(prices, (F.col("ndc_cd") == F.col("_ndc")) & (F.col("srvc_dt") == F.col("_dt")), "left").drop("_ndc", "_dt")
    refund = (F.col("wac_amt") - F.col("mfp_amt")) * F.col("quantity_dispensed").cast("decimal(10,3)")
    return priced.withColumn("sdra_amt", F.round(refund, 2).cast(AMOUNT))


def claim_pricing_rows(claim: DataFrame, pricing: DataFrame, columns: list[str]) -> DataFrame:
    """One row per claim with columns of its pricing row, NULL without one."""
    one_each = pricing.dropDuplicates(list(CLAIM_KEY)).select(*CLAIM_KEY, *columns)
    return one_per_claim(claim).join(one_each, list(CLAIM_KEY), "left")


def with_latest_response(claims: DataFrame, responses: DataFrame, column: str) -> DataFrame:
    """Add a column of each claim's latest response, NULL without one."""
    latest = latest_responses(responses, [column]).select(
        *[F.col(c).alias(k) for c, k in zip(RESPONSE_CLAIM_KEY, CLAIM_KEY)], column)
    return claims.join(latest, list(CLAIM_KEY), "left")


def reconciled(claim: DataFrame, pricing: DataFrame, responses: DataFrame) -> DataFrame:
    """Refunds owed, reported and paid per manufacturer and drug, with the claims that fall short."""
    claims = claim_pricing_rows(claim.select(*CLAIM_KEY, "mfr_id", "drug_id"), pricing, ["sdra_amt", "paid_amt"])
    claims = with_latest_response(claims, responses, "mra_rfnd_amt")
    owed, reported, paid = (F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("sdra_amt", "mra_rfnd_amt", "paid_amt"))
    return claims.groupBy(text_as_number("mfr_id").alias("mfr_id"), "drug_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(owed).cast(AMOUNT).alias("owed_amt"), F.sum(reported).cast(AMOUNT).alias("reported_amt"), F.sum(paid).cast(AMOUNT).alias("paid_amt"),
        F.count_if(reported < owed).alias("under_reported_claims"), F.count_if(paid < reported).alias("under_paid_claims"))


def cycle_times(claim: DataFrame, pricing: DataFrame, responses: DataFrame) -> DataFrame:
    """Days that claims take from one stage to the next, per manufacturer and drug, and claims still waiting.

    Claims are counted by their number of days, so the exact median and 95th
    percentile come from a running count over distinct values.
    """
    claims = claim_pricing_rows(claim.select(*CLAIM_KEY, "mfr_id", "drug_id", "mrn_process_dt"), pricing, ["pymt_stus_dt"])
    first = responses.groupBy(*[F.col(c).alias(k) for c, k in zip(RESPONSE_CLAIM_KEY, CLAIM_KEY)]).agg(F.min("mra_received_dt").alias("responded_dt"))
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(a).alias("begun"), F.col(b).alias("ended")) for name, (a, b) in STAGES.items()])
    steps = claims.join(first, list(CLAIM_KEY), "left").select(text_as_number("mfr_id").alias("mfr_id"), "drug_id", F.inline(stages))
    group = ["mfr_id", "drug_id", "stage"]
    counted = steps.filter("begun IS NOT NULL").groupBy(*group, F.date_diff("ended", "begun").alias("days")).agg(F.count(F.lit(1)).alias("n"))
    finished = F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("n"))), F.lit(0))
    by_days = F.array_sort(F.collect_list(F.when(F.col("days").isNotNull(), F.struct("days", "n"))))
    grouped = counted.groupBy(*group).agg(
        finished.alias("finished"), F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("waiting"),
        by_days.alias("by_days"), F.max("days").alias("max_days"))

    def least_days(percent: int) -> F.Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("int").alias("days"))
        enough = lambda n: n * 100 >= F.col("finished") * percent
        step = lambda a, r: F.struct((a["n"] + r["n"]).alias("n"), F.when(a["days"].isNotNull(), a["days"]).when(enough(a["n"] + r["n"]), r["days"]).alias("days"))
        return F.aggregate("by_days", start, step, lambda a: a["days"])

    return grouped.select(*group, "finished", "waiting", least_days(50).alias("median_days"), least_days(95).alias("p95_days"), "max_days")


def settled(claim: DataFrame, pricing: DataFrame) -> DataFrame:
    """What each claim is paid in money and in credit, after earlier reversals of its manufacturer and payee.

    The credit before a claim is the sum of what earlier claims added to it and took
    from it, above the least such sum so far: each new least marks amounts paid in
    money.  Both are running values, so an account of any size is settled by many tasks.
    """
    rows = claim_pricing_rows(claim.select(*CLAIM_KEY, "mfr_id", "payee_id"), pricing, ["disb_amt"])
    rows = rows.filter("payee_id IS NOT NULL AND disb_amt IS NOT NULL").select(
        *CLAIM_KEY, text_as_number("mfr_id").alias("mfr_id"), "payee_id", "disb_amt", (-F.col("disb_amt")).cast("decimal(28,2)").alias("_credit"))
    account = ["mfr_id", "payee_id"]
    summed = running_values(rows, CLAIM_KEY, {"_sum": ("sum", "_credit")}, account)
    earlier = summed.withColumn("_earlier", F.col("_sum") - F.col("_credit"))
    rows = running_values(earlier, CLAIM_KEY, {"_least": ("min", "_earlier")}, account)
    before = F.col("_earlier") - F.col("_least")
    applied = F.greatest(F.least(before, F.col("disb_amt")), F.lit(0))
    return rows.select(
        *CLAIM_KEY, *account, "disb_amt", applied.cast(AMOUNT).alias("credit_applied"),
        F.greatest(F.col("disb_amt") - applied, F.lit(0)).cast(AMOUNT).alias("monies_paid"),
        (before - applied + F.greatest("_credit", F.lit(0))).cast(AMOUNT).alias("credit_bal"))


PREVIOUS = {"prev_ndc_cd": "ndc_cd", "prev_rfnd_amt": "paid_amt", "prev_rfnd_pymt_dt": "pymt_stus_dt",
            "prev_quantity_dispensed": "quantity_dispensed", "prev_rfnd_calc_mthd_cd": "mra_rfnd_calc_mthd_cd"}


def refunds_to_true_up(claim: DataFrame, pricing: DataFrame, responses: DataFrame, wholesale: DataFrame, negotiated: DataFrame) -> DataFrame:
    """Paid claims whose refund would differ at today's prices, with the earlier payment beside it."""
    columns = [*CLAIM_KEY, "internal_claim_num", "ndc_cd", "srvc_dt", "quantity_dispensed"]
    paid = claim_pricing_rows(claim.select(*columns), pricing, ["paid_amt", "pymt_stus_dt"]).filter("paid_amt IS NOT NULL")
    priced = with_refund(paid, wholesale, negotiated).withColumn("difference_amt", (F.col("sdra_amt") - F.col("paid_amt")).cast(AMOUNT))
    changed = with_latest_response(priced.filter("difference_amt <> 0"), responses, "mra_rfnd_calc_mthd_cd")
    return changed.select(*CLAIM_KEY, "internal_claim_num", "wac_amt", "mfp_amt", "sdra_amt", "difference_amt",
                          *[F.col(c).alias(name) for name, c in PREVIOUS.items()])


def apply_true_up(claim: DataFrame, pricing: DataFrame, changed: DataFrame, run: RunContext) -> tuple[DataFrame, DataFrame]:
    """The next claim and pricing tables: changed claims are to be sent again, with their new and previous values."""
    moves = changed.select(*CLAIM_KEY, F.lit(codes.LOC_RESEND).alias("claim_loctn_cd"))
    audit = {"update_user_id": run.user_col(), "update_ts": run.local_ts_col()}
    values = changed.select(*CLAIM_KEY, "wac_amt", "mfp_amt", F.col("sdra_amt").cast("decimal(11,2)").alias("sdra_amt"), *PREVIOUS)
    return update_by_key(claim, moves, CLAIM_KEY, audit), update_by_key(pricing, values, CLAIM_KEY)


# ------------------------------------------------- registered (spark, dir) jobs

def true_up_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid refunds that price corrections have changed."""
    t = Tables(spark, tables_dir)
    return refunds_to_true_up(t.claim, t.claim_pricing, t.claim_response, t.wholesale_price, newest_good_file(t.price_list))


def price_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim's unit prices in force on its service date, and its refund."""
    t = Tables(spark, tables_dir)
    claims = one_per_claim(t.claim).select(*CLAIM_KEY, "internal_claim_num", "ndc_cd", "srvc_dt", "quantity_dispensed")
    priced = with_refund(claims, t.wholesale_price, newest_good_file(t.price_list))
    return priced.select(*CLAIM_KEY, "internal_claim_num", "wac_amt", "mfp_amt", "sdra_amt")


def reconcile_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds owed, reported and paid per manufacturer and drug."""
    t = Tables(spark, tables_dir)
    return reconciled(t.claim, t.claim_pricing, t.claim_response)


def refund_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long claims take to be noticed, answered and paid, per manufacturer and drug."""
    t = Tables(spark, tables_dir)
    return cycle_times(t.claim, t.claim_pricing, t.claim_response)


def settle_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversed refunds offset against later ones, per manufacturer and payee."""
    t = Tables(spark, tables_dir)
    return settled(t.claim, t.claim_pricing)
