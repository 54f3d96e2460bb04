"""Read-only views of the stored claim table: locations, codes, lookups and partners.

The claim table may hold exact repeated rows (rows equal in the claim key
``(received_dt, received_id)`` are copies), so every job reduces to one row
per claim key before counting or joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline import codes
from refundline.functions import claim_number, map_code, text_as_number
from refundline.operators.relational import bounded_broadcast
from refundline.operators.sequence import running_values
from refundline.sources.tables import Tables

CLAIM_KEY = ("received_dt", "received_id")


def one_per_claim(claim: DataFrame) -> DataFrame:
    """One row per claim key (copies of a key are equal, so any one will do)."""
    return claim.dropDuplicates(list(CLAIM_KEY))


def distinct_claims(claim: DataFrame) -> F.Column:
    return F.count_distinct(*[F.col(c) for c in CLAIM_KEY])


def location_counts(claim: DataFrame) -> DataFrame:
    """Claims (distinct keys), rows and repeated rows per workflow location."""
    return claim.groupBy("claim_loctn_cd").agg(
        distinct_claims(claim).alias("claims"), F.count(F.lit(1)).alias("rows")
    ).withColumn("repeated_rows", F.col("rows") - F.col("claims"))


def payment_pref_codes(claim: DataFrame, mapping=codes.PAYMENT_PREF_CODES) -> DataFrame:
    """Each stored payment preference with its partner code and number of claims."""
    return claim.groupBy("pymt_pref").agg(distinct_claims(claim).alias("claims")).select(
        "pymt_pref", map_code("pymt_pref", mapping).alias("code"), "claims"
    )


def product_drugs(drug_product: DataFrame) -> DataFrame:
    """Product code to drug; a code listed with two different drugs fails the job when read."""
    per_code = drug_product.groupBy("ndc_cd").agg(
        F.min("drug_id").alias("_drug"), F.count_distinct("drug_id").alias("_drugs")
    )
    return per_code.select(
        "ndc_cd",
        F.when(
            F.col("_drugs") > 1,
            F.raise_error(F.concat(F.lit("product code maps to several drugs: "), F.col("ndc_cd"))),
        ).otherwise(F.col("_drug")).alias("drug_id"),
    )


def product_drug_lookup_of(claim: DataFrame, drug_product: DataFrame) -> DataFrame:
    """Drug of each claimed product code (NULL when unknown) and the number of claims using it."""
    used = claim.filter(F.col("ndc_cd").isNotNull()).groupBy("ndc_cd").agg(distinct_claims(claim).alias("claims"))
    dims = bounded_broadcast(product_drugs(drug_product))
    return used.join(dims, "ndc_cd", "left").select("ndc_cd", "drug_id", "claims")


def claim_numbers(claim: DataFrame) -> DataFrame:
    """Each claim's number rebuilt in the three known styles and checked against the stored one."""
    keyed = claim.groupBy(*CLAIM_KEY).agg(
        F.first("internal_claim_num", ignorenulls=True).alias("internal_claim_num"),
        F.first("data_src_cd", ignorenulls=True).alias("data_src_cd"),
    )
    plain = claim_number("data_src_cd", "received_dt", "received_id", "plain")
    return keyed.select(
        *CLAIM_KEY,
        "internal_claim_num",
        plain.alias("icn_plain"),
        claim_number("data_src_cd", "received_dt", "received_id", "dashed").alias("icn_dashed"),
        claim_number("data_src_cd", "received_dt", "received_id", "long_year").alias("icn_long_year"),
        F.coalesce(plain == F.col("internal_claim_num"), F.lit(False)).alias("matches_stored"),
    )


def manufacturer_key_match(claim: DataFrame, drug_product: DataFrame) -> DataFrame:
    """How text manufacturer IDs on claims match numeric manufacturer IDs, as numbers and as text."""
    ids = drug_product.select("mfr_id").distinct()
    as_num = bounded_broadcast(ids.select(F.col("mfr_id").alias("_num"), F.lit(True).alias("matches_as_number")))
    as_text = bounded_broadcast(ids.select(F.col("mfr_id").cast("string").alias("_txt"), F.lit(True).alias("matches_as_text")))
    texts = claim.select(F.col("mfr_id").alias("mfr_id_text")).distinct().withColumn("as_number", text_as_number("mfr_id_text"))
    joined = texts.join(as_num, F.col("as_number") == F.col("_num"), "left").join(
        as_text, F.col("mfr_id_text") == F.col("_txt"), "left"
    )
    return joined.select(
        "mfr_id_text", "as_number",
        F.coalesce("matches_as_number", F.lit(False)).alias("matches_as_number"),
        F.coalesce("matches_as_text", F.lit(False)).alias("matches_as_text"),
    )


def workload(claim: DataFrame, locations=codes.ACTIONABLE_LOCATIONS) -> DataFrame:
    """Claims waiting per manufacturer (read as a number), drug and actionable location."""
    waiting = one_per_claim(claim.filter(F.col("claim_loctn_cd").isin(list(locations))))
    return waiting.groupBy(
        text_as_number("mfr_id").alias("mfr_id"), "drug_id", "claim_loctn_cd"
    ).agg(F.count(F.lit(1)).alias("claims"))


def partner_refs(drug_product: DataFrame) -> DataFrame:
    """One row per (manufacturer, drug) partner with its reference and the smallest name spelling."""
    per_mfr = drug_product.groupBy("mfr_id").agg(
        F.min("mfr_ref_id").alias("mfr_ref_id"), F.min("mfr_name").alias("mfr_name")
    )
    return drug_product.select("mfr_id", "drug_id").distinct().join(per_mfr, "mfr_id", "inner")


def manufacturer_refs(claims: DataFrame, drug_product: DataFrame) -> DataFrame:
    """The partner reference of each claim's own manufacturer and drug (NULL when not a partner)."""
    refs = bounded_broadcast(partner_refs(drug_product).select(
        F.col("mfr_id").alias("_mfr"), F.col("drug_id").alias("_drug"), "mfr_ref_id"
    ))
    cond = (text_as_number(claims["mfr_id"]) == F.col("_mfr")) & (claims["drug_id"] == F.col("_drug"))
    return claims.join(refs, cond, "left").drop("_mfr", "_drug")


def attach_refs_to_payable(claim: DataFrame, drug_product: DataFrame) -> DataFrame:
    payable = one_per_claim(claim.filter(F.col("claim_loctn_cd") == codes.LOC_PAYABLE))
    return manufacturer_refs(payable, drug_product).select(*CLAIM_KEY, "mfr_ref_id")


def fill_process_dates(claim: DataFrame, location: str = codes.LOC_RESEND) -> DataFrame:
    """Process dates of claims at ``location``, filled forward within each partner file order.

    File order is provider NPI as text (NULL last), then claim number, then
    received date.
    """
    claims = one_per_claim(claim.filter(F.col("claim_loctn_cd") == location))
    npi = F.col("srvc_npi_num").cast("string")
    claims = claims.select(*CLAIM_KEY, "drug_id", "internal_claim_num", "mrn_process_dt",
                           text_as_number("mfr_id").alias("_mfr"), npi.isNull().alias("_no_npi"), npi.alias("_npi"))
    order = ["_no_npi", "_npi", "internal_claim_num", "received_dt"]
    filled = running_values(claims, order, {"process_dt": ("last", "mrn_process_dt")}, ["_mfr", "drug_id"])
    return filled.select(*CLAIM_KEY, "process_dt")


# ------------------------------------------------- registered (spark, dir) jobs

def claims_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored claims per workflow location, with the number of repeated rows."""
    return location_counts(Tables(spark, tables_dir).claim)


def map_payment_pref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payment preferences mapped to partner payment codes."""
    return payment_pref_codes(Tables(spark, tables_dir).claim)


def product_drug_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug of each claimed product code."""
    t = Tables(spark, tables_dir)
    return product_drug_lookup_of(t.claim, t.drug_product)


def build_claim_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim numbers rebuilt in three styles and checked against the stored number."""
    return claim_numbers(Tables(spark, tables_dir).claim)


def mfr_cast_key_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-versus-number matching of manufacturer IDs."""
    t = Tables(spark, tables_dir)
    return manufacturer_key_match(t.claim, t.drug_product)


def partner_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims waiting per partner and actionable location."""
    return workload(Tables(spark, tables_dir).claim)


def attach_manufacturer_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner reference of each payable claim's own manufacturer and drug."""
    t = Tables(spark, tables_dir)
    return attach_refs_to_payable(t.claim, t.drug_product)


def forward_fill_process_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resend claims' process dates filled forward in partner file order."""
    return fill_process_dates(Tables(spark, tables_dir).claim)
