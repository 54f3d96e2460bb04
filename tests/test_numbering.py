"""Gap-free numbering: same numbers however the input is partitioned, with hot keys and ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refundline.operators.sequence import number_keys, number_rows, number_within

ROWS = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 40), st.sampled_from(["a", "b", None])),
    min_size=0, max_size=120,
)


def expected_numbers(rows, start):
    order = sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or "")))
    return sorted(((r, start + i) for i, r in enumerate(order)), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7), start=st.integers(1, 1_000_000))
def test_number_rows_is_gap_free_under_any_partitioning(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "f string, n int, t string").repartition(parts)
    out = number_rows(df, ["f", "n"], start, "seq", "next", [F.col("t").asc_nulls_first()], bucket_width=8)
    got = sorted((((r.f, r.n, r.t), r.seq) for r in out.collect()), key=repr)
    assert got == expected_numbers(rows, start)
    assert {r.next for r in out.collect()} <= {start + len(rows)}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7))
def test_number_keys_counts_repeats(spark, rows, parts):
    df = spark.createDataFrame(rows, "f string, n int, t string").repartition(parts)
    out = number_keys(df, ["f", "n"], 1, "seq", None, bucket_width=8)
    got = sorted((r.f, r.n, r.seq) for r in out.collect())
    order = sorted((r[0], r[1]) for r in rows)
    assert got == sorted((f, n, i + 1) for i, (f, n) in enumerate(order))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7))
def test_number_within_restarts_per_partition(spark, rows, parts):
    uniq = sorted(set(rows), key=str)
    df = spark.createDataFrame(uniq, "f string, n int, t string").repartition(parts)
    keys = [F.col("n"), F.col("t").isNull(), F.col("t")]
    out = number_within(df, ["f"], keys, [F.floor(F.col("n") / 10)], "pos")
    got = sorted(((r.f, r.n, r.t, r.pos) for r in out.collect()), key=repr)
    want = []
    for f in {r[0] for r in uniq}:
        mine = sorted((r for r in uniq if r[0] == f), key=lambda r: (r[1], r[2] is None, r[2] or ""))
        want += [(r[0], r[1], r[2], i + 1) for i, r in enumerate(mine)]
    assert got == sorted(want, key=repr)
