"""Reference-data refreshes: wholesale unit prices and the pharmacy provider mirror.

Both are full refreshes from an upstream source: the new rows replace the
target only when the source produced some, so an empty or failed extract
never wipes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.context import RunContext, default_run
from refundline.operators.mutations import update_by_key
from refundline.operators.quality import require_non_empty
from refundline.plans.claim_state import CLAIM_KEY, one_per_claim
from refundline.sources.tables import Tables

# Record type of the wholesale price rows the refund calculation uses.
WHOLESALE_RECORD_TYPE = "Q01"

# The 49 columns of the pharmacy provider view, in view order.
PROVIDER_COLUMNS = (
    "prvdr_ncpdp_id", "prvdr_ncpdp_dba_name", "prvdr_ncpdp_lgl_busns_name", "prvdr_ncpdp_store_num",
    "prvdr_ncpdp_line_1_adr", "prvdr_ncpdp_line_2_adr", "prvdr_ncpdp_invld_plc_name", "prvdr_ncpdp_invld_state_cd",
    "prvdr_ncpdp_invld_zip_cd", "prvdr_ncpdp_invld_cnty_cd", "geo_sk", "geo_zip4_cd", "prvdr_ncpdp_site_tel_num",
    "prvdr_ncpdp_site_extnsn_num", "prvdr_ncpdp_site_fax_num", "prvdr_ncpdp_site_email_adr", "prvdr_ncpdp_store_open_dt",
    "prvdr_ncpdp_store_clsr_dt", "prvdr_ncpdp_mlg_line_1_adr", "prvdr_ncpdp_mlg_line_2_adr",
    "prvdr_ncpdp_invld_mlg_plc_name", "prvdr_ncpdp_invld_mlg_state_cd", "prvdr_ncpdp_invld_mlg_zip_cd", "geo_mlg_sk",
    "geo_mlg_zip4_cd", "prvdr_ncpdp_cntct_1st_name", "prvdr_ncpdp_cntct_mdl_name", "prvdr_ncpdp_cntct_last_name",
    "prvdr_ncpdp_cntct_title_name", "prvdr_ncpdp_cntct_tel_num", "prvdr_ncpdp_cntct_extnsn_num",
    "prvdr_ncpdp_cntct_email_adr", "prvdr_ncpdp_dspnsr_cls_cd", "prvdr_ncpdp_1_dspnsr_type_cd",
    "prvdr_ncpdp_2_dspnsr_type_cd", "prvdr_ncpdp_3_dspnsr_type_cd", "prvdr_ncpdp_upin_id", "prvdr_ncpdp_npi",
    "prvdr_ncpdp_fed_tax_num", "prvdr_ncpdp_state_lcns_num", "prvdr_ncpdp_state_tax_num", "prvdr_ncpdp_dlt_dt",
    "prvdr_ncpdp_hstry_vrsn_dt", "prvdr_ncpdp_deactvtn_cd", "prvdr_ncpdp_physn_name", "prvdr_ncpdp_reinstmt_cd",
    "prvdr_ncpdp_reinstmt_dt", "prvdr_ncpdp_stus_340b_cd", "prvdr_ncpdp_stus_340b_sw",
)


def eligible_products(drug_product: DataFrame) -> DataFrame:
    """Product codes with a negotiated price (the refresh is limited to these)."""
    return drug_product.select("ndc_cd").filter(F.col("ndc_cd").isNotNull()).distinct()


def wholesale_price_refresh(prices: DataFrame, drug_product: DataFrame, run: RunContext,
                            record_type: str = WHOLESALE_RECORD_TYPE) -> DataFrame:
    """New wholesale price rows: record type ``record_type`` for eligible product codes, with audit columns.

    ``prices`` has ndc_cd, ndc_rec_cd, ndc_price_dt and ndc_unit_amt.  The
    price source is filtered on the record type before the semi join, so the
    predicate reaches its scan.
    """
    eligible = eligible_products(drug_product)
    require_non_empty(eligible, "the eligible product list")
    rows = prices.filter(F.col("ndc_rec_cd") == record_type).join(eligible, "ndc_cd", "left_semi")
    return rows.select(
        "ndc_cd", "ndc_price_dt", "ndc_unit_amt", run.user_col().alias("insert_user_id"), run.local_ts_col().alias("insert_ts")
    )


def recovered_npis(claim: DataFrame, view: DataFrame) -> DataFrame:
    """The NPI of claims that carry only their pharmacy's NCPDP ID, and whether it was found.

    Of a pharmacy's rows with a ten-digit NPI, those of its newest version count.
    They must agree.  Pharmacies are reduced to one row each, so versions and copies never repeat a claim.
    """
    npi = F.trim("prvdr_ncpdp_npi")
    rows = view.select(F.col("prvdr_ncpdp_id").alias("ncpdp_id"), F.col("prvdr_ncpdp_hstry_vrsn_dt").alias("version"),
                       F.when(npi.rlike("^[0-9]{10}$"), npi).alias("npi"))
    versions = rows.groupBy("ncpdp_id", "version").agg(F.min("npi").alias("least"), F.max("npi").alias("greatest"))
    newest = versions.groupBy("ncpdp_id").agg(
        F.lit(True).alias("known"), F.max(F.when(F.col("least").isNotNull(), F.struct("version", "least", "greatest"))).alias("newest"))
    least, greatest = F.col("newest.least"), F.col("newest.greatest")
    status = F.when(F.col("known").isNull(), "unknown").when(least.isNull(), "no_npi").when(least != greatest, "ambiguous").otherwise("found")
    missing = one_per_claim(claim.filter("srvc_npi_num IS NULL AND ncpdp_id IS NOT NULL")).select(*CLAIM_KEY, "ncpdp_id")
    return missing.join(newest, "ncpdp_id", "left").select(
        *CLAIM_KEY, "ncpdp_id", F.when(status == "found", least.cast("bigint")).alias("srvc_npi_num"), status.alias("status"))


def with_recovered_npis(claim: DataFrame, recovered: DataFrame) -> DataFrame:
    """The next claim table: found NPIs filled in, everything else as it was."""
    return update_by_key(claim, recovered.filter("status = 'found'").select(*CLAIM_KEY, "srvc_npi_num"), CLAIM_KEY)


def provider_mirror(view: DataFrame, run: RunContext) -> DataFrame:
    """The provider view's 49 columns plus audit columns, ready to replace the mirror."""
    cols = [F.col(c) if c in view.columns else F.lit(None).cast("string").alias(c) for c in PROVIDER_COLUMNS]
    return view.select(
        *cols, run.user_col().alias("insert_user_id"), run.local_ts_col().alias("insert_ts"),
        F.lit(None).cast("timestamp_ntz").alias("update_ts"),
    )


# ------------------------------------------------- registered (spark, dir) jobs

def refresh_drug_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wholesale prices of products with a negotiated price, as they replace the stored ones."""
    t = Tables(spark, tables_dir)
    return wholesale_price_refresh(t.wholesale_price, t.drug_product, default_run())


def mirror_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pharmacy mirror as copied from the provider view."""
    return provider_mirror(Tables(spark, tables_dir).provider_view, default_run())


def recover_provider_npis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing NPIs of claims, looked up by their pharmacy's NCPDP ID."""
    t = Tables(spark, tables_dir)
    return recovered_npis(t.claim, t.provider_view)
