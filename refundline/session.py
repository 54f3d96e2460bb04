"""Spark session settings the jobs are tuned for, and the shared scratch folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), UTC session time so no
# conversion depends on the host, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Optimizer settings the jobs rely on.  Constraint inference grows
# super-linearly with the wide, many-alias projections that parse
# fixed-width layouts (tens of seconds of planning for one job), and the
# jobs gain nothing from it, so it is turned off for sessions running them.
JOB_SQL_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
}


def apply_job_settings(spark: SparkSession) -> None:
    for k, v in JOB_SQL_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def build_session(app_name: str = "refundline", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **JOB_SQL_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or keep restartable state write below it.  It
    is read from the session; a job never invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def child_dir(spark: SparkSession, *parts: str) -> str:
    return os.path.join(shared_dir(spark), *parts)
