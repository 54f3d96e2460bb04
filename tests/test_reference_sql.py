"""Each job with reference SQL returns exactly the rows the SQL states, on the
regular tables and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from refundline.catalog import JOBS
from refundline.plans import reference_sql
from tests.conftest import assert_frames_match, duck

NAMES = [n for n in reference_sql.available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, name):
    assert_frames_match(JOBS[name](spark, sf_dir), duck(sf_dir), reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_frames_match(JOBS[name](spark, odd_dir), duck(odd_dir), reference_sql.load(name))
