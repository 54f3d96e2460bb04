import math

import numpy as np
import pytest

from refundline.llm import hash_search, voronoi
from refundline.llm.vectors import usable_vectors

VECTORS = "vec_id long, embedding array<float>, score string"


@pytest.fixture
def stored(spark):
    """300 made-up vectors in clusters, with copies, and some that can't be compared."""
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((6, 8))[rng.integers(0, 6, 300)] + rng.standard_normal((300, 8)) * 0.3
    rows[50:80] = rows[50]
    vectors = [(i, v.tolist(), "") for i, v in enumerate(rows.astype(np.float32))]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] * 8, [1.0]]
    return spark.createDataFrame(vectors + [(1000 + i, v, "") for i, v in enumerate(odd)], VECTORS)


def test_unusable_vectors_are_left_out(stored):
    assert (usable_vectors(stored, zero_too=True)[0].count(), usable_vectors(stored, zero_too=False)[0].count()) == (301, 300)


def test_products_are_exact(stored):
    rows, length = usable_vectors(stored, zero_too=True)
    rows = rows.selectExpr("id", "transform(vector, x -> cast(floor(x * 256) as double)) AS vector")
    all_ = {r["id"]: np.array(r["vector"]) for r in rows.collect()}
    want = set()
    for q in (i for i in all_ if i % 7 == 0):
        scores = sorted((-int(all_[q] @ v), i) for i, v in all_.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    for pivots in (1, 16):
        found = voronoi.top_products(rows.filter("id % 7 = 0"), rows, length, 5, pivots)
        assert {tuple(r) for r in found.collect()} == want


def test_neighbours_are_found_and_measured(stored):
    rows, length = usable_vectors(stored, zero_too=False)
    all_ = {r["id"]: np.array(r["vector"]) for r in rows.collect()}
    found = hash_search.nearest_vectors(rows.filter("id % 3 = 0"), rows, length, 10).collect()
    hits = 0
    for q in (i for i in all_ if i % 3 == 0):
        near = sorted((float(np.sqrt(((v - all_[q]) ** 2).sum())), i) for i, v in all_.items() if i != q)[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(np.isclose(s, np.linalg.norm(all_[i] - all_[q])) for _, i, s in mine)
        hits += len({m[1] for m in mine} & {i for _, i in near})
    assert hits >= 0.9 * len(found)


def test_fewer_rows_than_wanted(stored):
    rows, length = usable_vectors(stored.filter("vec_id < 4"), zero_too=False)
    assert hash_search.nearest_vectors(rows, rows, length, 10).count() == 12
    assert voronoi.top_products(rows, rows, length, 5).count() == 12
    none = stored.limit(0)
    rows, length = usable_vectors(none, zero_too=False)
    assert hash_search.nearest_vectors(rows, rows, length, 10).count() == voronoi.top_products(rows, rows, length, 5).count() == 0


def test_every_code_within_the_radius_is_retrieved():
    codes = np.random.default_rng(2).integers(0, 256, (500, 4), np.uint8)
    index = hash_search.SubstringIndex(codes)
    for radius in range(0, 33, 3):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(1) <= radius)
        assert list(index.within(codes[0], radius)) == list(want)
