import numpy as np
import pytest

from refundline.llm import whitening
from refundline.llm.vectors import usable_vectors


def symmetric(values, seed=3):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("matrix", [
    symmetric(np.arange(1.0, 41)), symmetric([5.0] * 6 + [1.0] * 6), symmetric(np.logspace(0, -12, 20)), np.eye(9), np.zeros((4, 4)),
    symmetric(1 + np.arange(30) * 1e-9), np.array([[2.0]]), np.array([[2.0, 1.0], [1.0, 2.0]]), np.diag([1.0, 9.0, 4.0]),
])
def test_components_solve_the_eigenvalue_equation(matrix):
    k = min(8, len(matrix))
    values, vectors = whitening.leading_components(matrix, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-13 * max(1, np.abs(matrix).max()))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, np.abs(matrix).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)


def test_whitened_rows_equal_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((400, 12)) * np.arange(1, 13) * 9).astype(np.int64) + 1_000_000
    rows = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(x)], "id long, vector array<double>").repartition(7)
    found = whitening.whiten(rows, 12, 5).collect()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    mine = np.zeros((400, 5))
    for r in found:
        mine[r["vec_id"], r["component"] - 1] = r["whitened"]
    assert len(found) == 2000 and np.allclose(np.abs(mine), np.abs(want), atol=1e-8)
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == 400
    by_id = {r["vec_id"]: r["deviation"] for r in found}
    assert all(by_id[i] == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for i, v in enumerate(x))
    assert {r["component"]: round(r["explained"], 9) for r in found} == {i + 1: round(v / values.sum(), 9) for i, v in enumerate(values[::-1][:5])}


def test_odd_tables(spark):
    vectors = "vec_id long, embedding array<float>, component string"
    equal = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(3)], vectors)
    assert whitening.whiten(*usable_vectors(equal, zero_too=True)).count() == 0
    assert whitening.whiten(*usable_vectors(equal.limit(0), zero_too=True)).count() == 0
    flat = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [3.0, 2.0], ""), (2, None, ""), (3, [None, 1.0], "")], vectors)
    assert sorted((r["vec_id"], r["component"], abs(r["whitened"])) for r in whitening.whiten(*usable_vectors(flat, zero_too=True)).collect()) == [
        (0, 1, 1.0), (1, 1, 1.0)]
