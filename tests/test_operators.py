"""Table mutations, sinks and the split-wise text reader on small frames built here,
checked against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from refundline.context import RunContext
from refundline.operators import mutations
from refundline.sources.files import read_text_lines

SCHEMA = "k1 string, k2 int, loc string, upd string, note string"
# Made-up claim rows: a NULL key, a repeated key and a row no change touches.
TARGET = [
    ("a", 1, "011", None, "x"),
    ("a", 1, "011", None, "x-copy"),
    ("b", 2, "012", None, None),
    (None, 3, "041", None, "null key"),
    ("c", 4, "083", "old", "untouched"),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def target(spark):
    return spark.createDataFrame(TARGET, SCHEMA)


def test_update_by_key(spark, target):
    changes = spark.createDataFrame([("a", 1, "051"), ("b", 2, "052"), ("b", 2, "050"), (None, 3, "999")],
                                    "k1 string, k2 int, loc string")
    got = mutations.update_by_key(target, changes, ["k1", "k2"], audit={"upd": F.lit("run")})
    assert got.columns == target.columns
    assert rows(got) == sorted([
        ("a", 1, "051", "run", "x"), ("a", 1, "051", "run", "x-copy"), ("b", 2, "052", "run", None),
        (None, 3, "041", None, "null key"), ("c", 4, "083", "old", "untouched"),
    ], key=str)


def test_set_once(spark, target):
    keys = spark.createDataFrame([("b", 2), ("c", 4), ("c", 4)], "k1 string, k2 int")
    got = mutations.set_once(target, keys, ["k1", "k2"], "upd", F.lit("2026-11-16"))
    want = [r if (r[0], r[1]) not in {("b", 2), ("c", 4)} or r[3] is not None else r[:3] + ("2026-11-16",) + r[4:]
            for r in TARGET]
    assert rows(got) == sorted(want, key=str)


def test_insert_if_absent(spark, target):
    new = spark.createDataFrame([("a", 1, "000", None, "dup"), ("d", 5, "000", None, "new"), ("d", 5, "000", None, "new")],
                                SCHEMA)
    got = mutations.insert_if_absent(target, new, ["k1", "k2"])
    assert rows(got) == sorted(TARGET + [("d", 5, "000", None, "new")], key=str)


def test_delete_and_replace(spark, target):
    keys = spark.createDataFrame([("a", 1), (None, 3)], "k1 string, k2 int")
    assert rows(mutations.delete_by_key(target, keys, ["k1", "k2"])) == sorted(
        [r for r in TARGET if (r[0], r[1]) != ("a", 1)], key=str)
    fresh = spark.createDataFrame([("a", 1, "201", None, "only")], SCHEMA)
    assert rows(mutations.replace_rows(target, fresh, ["k1", "k2"])) == sorted(
        [r for r in TARGET if (r[0], r[1]) != ("a", 1)] + [("a", 1, "201", None, "only")], key=str)


def test_text_lines_numbered_across_splits(scratch):
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    for f in range(2):
        with open(os.path.join(folder, f"f{f}.txt"), "w") as fh:
            for i in range(1, 1501):
                fh.write(f"{f}|{i}|{'x' * (i % 37)}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3000
    assert all(int(r.line.split("|")[1]) == r.line_num and r.file_name == f"f{r.line.split('|')[0]}.txt" for r in got)


def test_run_dates_are_local(spark):
    run = RunContext.at("2026-11-16T03:00:00+00:00")
    assert run.run_date == dt.date(2026, 11, 15)


def test_broadcast_only_within_rows_and_bytes(spark):
    from refundline.operators.relational import bounded_broadcast, estimated_row_bytes

    narrow = spark.range(100).select(F.col("id").cast("string").alias("k"))
    wide = spark.range(100).select(*[F.col("id").cast("string").alias(f"c{i}") for i in range(40)])
    assert estimated_row_bytes(wide.schema) > 40 * estimated_row_bytes(narrow.schema) / 2

    def broadcast_hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert broadcast_hinted(bounded_broadcast(narrow))
    assert not broadcast_hinted(bounded_broadcast(narrow, max_rows=50))
    assert not broadcast_hinted(bounded_broadcast(wide, max_bytes=100 * estimated_row_bytes(wide.schema) // 2))
