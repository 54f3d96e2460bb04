"""A partner holding a third of all rows: numbering and forward fill still spread it over
many tasks, and give the same result as one ordered pass."""

import random

import pytest
from pyspark.sql import functions as F

from refundline.operators.relational import forward_fill
from refundline.operators.sequence import number_within, running_values


def skewed_rows(n=6000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        partner = "hot" if i % 3 == 0 else f"p{rnd.randrange(50)}"
        value = None if rnd.random() < 0.6 else rnd.randrange(1000)
        rows.append((partner, i, value))
    return rows


@pytest.fixture
def uncoalesced(spark):
    """Keep every shuffle partition, as at full data volume; small test data would be coalesced into one."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, old)


def test_hot_partner_numbered_by_many_tasks(uncoalesced):
    spark = uncoalesced
    df = spark.createDataFrame(skewed_rows(), "partner string, k int, v int").repartition(8)
    out = number_within(df, ["partner"], [F.col("k")], [F.floor(F.col("k") / 250)], "pos")
    tagged = out.select("partner", "k", "pos", F.spark_partition_id().alias("task"))
    hot = tagged.filter("partner = 'hot'").collect()
    assert len({r.task for r in hot}) > 1
    assert [r.pos for r in sorted(hot, key=lambda r: r.k)] == list(range(1, len(hot) + 1))


def test_hot_partner_forward_fill_matches_one_pass(uncoalesced):
    spark = uncoalesced
    df = spark.createDataFrame(skewed_rows(), "partner string, k int, v int").repartition(8).withColumn("one", F.lit(1))
    segmented = running_values(df, ["k"], {"filled": ("last", "v"), "pos": ("sum", "one"), "low": ("min", "v")}, ["partner"])
    single = forward_fill(df, "v", ["partner"], [F.col("k")], "filled")
    got = sorted((r.partner, r.k, r.filled) for r in segmented.collect())
    want = sorted((r.partner, r.k, r.filled) for r in single.collect())
    assert got == want
    hot_tasks = segmented.filter("partner = 'hot'").select(F.spark_partition_id().alias("t")).distinct().count()
    assert hot_tasks > 1
    hot = sorted((r for r in segmented.collect() if r.partner == "hot"), key=lambda r: r.k)
    assert [r.pos for r in hot] == list(range(1, len(hot) + 1))
    seen = [r.v if r.v is not None else 10**9 for r in hot]
    assert [r.low for r in hot] == [m if (m := min(seen[: i + 1])) < 10**9 else None for i in range(len(hot))]
