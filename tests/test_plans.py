"""Plan checks: every job stays on the JVM (no Python evaluation), and the
scans of stored tables stay few whatever the number of partners."""

import re

import pytest

from refundline.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf_dir):
    return {name: executed_plan(fn(spark, sf_dir)) for name, fn in JOBS.items()}


def test_no_python_evaluation(plans):
    offenders = {name: [n for n in PYTHON_NODES if n in plan] for name, plan in plans.items()}
    assert not {k: v for k, v in offenders.items() if v}


def test_scans_per_job_are_few(plans):
    scans = {name: len(re.findall(r"Scan parquet|FileScan parquet", plan)) for name, plan in plans.items()}
    assert max(scans.values()) <= 12, sorted(scans.items(), key=lambda kv: -kv[1])[:5]
