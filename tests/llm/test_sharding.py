import numpy as np
import pytest

from refundline.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000, 4097])
def test_permutation_and_its_inverse(n):
    moved = sharding.permute(np.arange(n), n)
    assert sorted(moved) == list(range(n))
    assert list(sharding.permute(moved, n, backwards=True)) == list(range(n))


def test_shards_are_even_gapless_and_computable(spark):
    rows = spark.range(1003).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(rows, ["doc_id"], shards=10).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert sharding.row_at(r["shard"], r["slot"], 1003, shards=10) == r["doc_id"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {100, 101}
    again = sharding.assign_shards(rows.repartition(5), ["doc_id"], shards=10).collect()
    assert sorted(placed) == sorted(again)


def test_null_and_repeated_rows_each_get_a_place(spark):
    rows = spark.createDataFrame([(None,), (None,), (1,), (1,), (1,)], "doc_id long")
    placed = sharding.assign_shards(rows, ["doc_id"], shards=2).collect()
    assert len({(r["shard"], r["slot"]) for r in placed}) == 5
    assert sharding.assign_shards(rows.limit(0), ["doc_id"]).count() == 0


def test_columns_called_like_the_result(spark):
    rows = spark.createDataFrame([(i, "a", "b", "c", "d") for i in range(9)], "id long, shard string, slot string, number string, place string")
    found = sharding.assign_shards(rows, ["id"], shards=4)
    assert found.columns == ["id", "number", "place", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in found.collect()) == sorted((i % 4, i // 4) for i in range(9))
