"""Manufacturer responses and response errors.

Responses are many per claim and may be reloaded (rows equal in
``(mra_received_dt, mra_received_id)`` are copies).  "Latest" reductions are
grouped ``max``/``min`` aggregates of a struct, so partial aggregation copes
with claims that have very many responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.context import RunContext, default_run
from refundline.operators.relational import latest_by
from refundline.sources.tables import Tables

RESPONSE_CLAIM_KEY = ("claim_received_dt", "claim_received_id")
RESPONSE_ID = ("mra_received_dt", "mra_received_id")


def latest_responses(responses: DataFrame, payload: list[str]) -> DataFrame:
    """Each claim's latest response (greatest receipt date, then response ID) with ``payload``
    columns and ``n_responses``, the number of distinct responses of the claim."""
    best = F.max(F.struct(F.col("mra_received_dt").alias("_d"), F.col("mra_received_id").alias("_i"),
                          *[F.col(p).alias(p) for p in payload]))
    agg = responses.groupBy(*RESPONSE_CLAIM_KEY).agg(
        best.alias("_best"), F.count_distinct(*[F.col(c) for c in RESPONSE_ID]).alias("n_responses")
    )
    return agg.select(*RESPONSE_CLAIM_KEY, *[F.col(f"_best.{p}").alias(p) for p in payload], "n_responses")


def latest_response_of(responses: DataFrame) -> DataFrame:
    return latest_responses(
        responses, ["mra_received_dt", "mra_received_id", "mra_stus_cd", "mra_rfnd_amt"]
    ).select(*RESPONSE_CLAIM_KEY, "mra_received_dt", "mra_received_id", "mra_stus_cd", "mra_rfnd_amt", "n_responses")


def latest_independent(responses: DataFrame) -> DataFrame:
    """The older rule: keep a response only if it has both the claim's greatest date and greatest ID."""
    distinct = responses.select(*RESPONSE_CLAIM_KEY, *RESPONSE_ID).distinct()
    maxima = responses.groupBy(*RESPONSE_CLAIM_KEY).agg(
        F.max("mra_received_dt").alias("_max_dt"), F.max("mra_received_id").alias("_max_id")
    )
    kept = distinct.join(maxima, list(RESPONSE_CLAIM_KEY), "inner").filter(
        (F.col("mra_received_dt") == F.col("_max_dt")) & (F.col("mra_received_id") == F.col("_max_id"))
    )
    return kept.select(*RESPONSE_CLAIM_KEY, *RESPONSE_ID)


def unsent_error_order() -> list:
    """Newest insert time first (NULL newest), then error code (NULL last), then response file."""
    ts = F.col("insert_ts")
    return [
        ts.isNotNull(),
        -F.unix_micros(ts.cast("timestamp")),
        F.col("mra_error_cd").isNull(),
        F.col("mra_error_cd"),
        F.col("claim_file_metadata_id"),
    ]


def unsent_errors(errors: DataFrame) -> DataFrame:
    """Response errors not yet reported back."""
    return errors.filter(F.col("mrn_sent") == F.lit(False))


def latest_unsent_errors(errors: DataFrame) -> DataFrame:
    """Per claim number, its newest response error not yet reported back."""
    payload = ["claim_received_dt", "claim_received_id", "claim_file_metadata_id", "mra_error_cd", "insert_ts"]
    return latest_by(unsent_errors(errors), ["internal_claim_num"], unsent_error_order(), payload, newest=False).select(
        "internal_claim_num", *payload
    )


def repeated_loads(responses: DataFrame) -> DataFrame:
    """Responses loaded more than once (rows equal in every column), with the number of copies."""
    groups = responses.groupBy(*responses.columns).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    return groups.select("mra_received_dt", "mra_received_id", "claim_received_id", "copies")


def orphans(responses: DataFrame, claim: DataFrame) -> DataFrame:
    """Responses whose claim key matches no stored claim (one row per response)."""
    claims = claim.select(F.col("received_dt").alias("_dt"), F.col("received_id").alias("_id")).distinct()
    lonely = responses.join(
        claims, (F.col("claim_received_dt") == F.col("_dt")) & (F.col("claim_received_id") == F.col("_id")), "left_anti"
    )
    return lonely.select(*RESPONSE_ID, *RESPONSE_CLAIM_KEY, "internal_claim_num").dropDuplicates(list(RESPONSE_ID))


def new_response_errors(responses: DataFrame, errors: DataFrame, run: RunContext) -> DataFrame:
    """Error codes reported in responses that ``errors`` doesn't hold yet, one row each, ready to be added to it."""
    reported = responses.select(
        "internal_claim_num", *RESPONSE_CLAIM_KEY, "claim_file_metadata_id",
        F.explode(F.array(*[F.col(f"mra_error_cd_{i}") for i in range(1, 11)])).alias("mra_error_cd"),
    ).filter(F.trim("mra_error_cd") != "").distinct()
    return reported.join(errors.select(*reported.columns), reported.columns, "left_anti").select(
        "*", F.lit(False).alias("mrn_sent"), run.local_ts_col().alias("insert_ts"))


# ------------------------------------------------- registered (spark, dir) jobs

def load_response_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error codes of manufacturer responses that aren't recorded yet."""
    t = Tables(spark, tables_dir)
    return new_response_errors(t.claim_response, t.response_error, default_run())


def latest_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim's latest manufacturer response and its number of responses."""
    return latest_response_of(Tables(spark, tables_dir).claim_response)


def latest_response_independent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses kept by the independent greatest-date and greatest-ID rule."""
    return latest_independent(Tables(spark, tables_dir).claim_response)


def latest_unsent_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest unsent response error per claim number."""
    return latest_unsent_errors(Tables(spark, tables_dir).response_error)


def repeated_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses loaded more than once."""
    return repeated_loads(Tables(spark, tables_dir).claim_response)


def orphan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that refer to no stored claim."""
    t = Tables(spark, tables_dir)
    return orphans(t.claim_response, t.claim)
