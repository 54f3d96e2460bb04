import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from refundline.session import build_session

TABLES = (
    "claim_feed", "claim_text", "payment_feedback", "price_list", "claim_message", "claim",
    "claim_pricing", "claim_response", "response_error", "bank_detail", "file_manifest", "drug_product", "wholesale_price", "provider_view",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="refundline-tests-")
    session = build_session(
        "refundline-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="refundline-run-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_frames_match(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = normalized([r.asDict() for r in spark_df.collect()], columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = normalized([dict(zip(names, row)) for row in res.fetchall()], columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
