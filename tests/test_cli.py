"""The command-line runner writes a job's result where asked."""

import os

from refundline.__main__ import main
from refundline.catalog import JOBS


def test_runner_writes_job_result(spark, sf_dir, scratch, capsys):
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS) and listed[0].split(":")[0] == sorted(JOBS)[0]
    out = os.path.join(scratch, "claims_by_location")
    main(["claims_by_location", sf_dir, out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in JOBS["claims_by_location"](spark, sf_dir).collect())
