import math

from refundline.llm import mixing, near_copies, toxicity


def levels(sizes, weights, budget, repeats):
    """Targets by repeated resharing of what full sources can't use."""
    targets, full = {}, set()
    while True:
        left = budget - sum(repeats * sizes[s] for s in full)
        share = sum(weights[s] for s in sizes if s not in full)
        targets = {s: repeats * sizes[s] if s in full else left * weights[s] / share for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > repeats * sizes[s]}
        if not over:
            return targets
        full |= over


def test_sources_come_near_their_targets(documents, words):
    names = ["b", "a", "é", "Z", None, "c"]
    rows = [(i, words(1 + i % 40, i), "a" if i % 3 == 0 else names[i % 6]) for i in range(1500)]
    rows += [(5000, None, "a"), (5001, " \t", "only empty"), (5002, "", "b")]
    plan = mixing.mix_plan(documents(rows)).collect()
    assert len(plan) == len(rows)
    source = {i: s for i, _, s in rows}
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in {r[2] for r in rows}}
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets = levels(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        mine = [r for r in plan if source[r["doc_id"]] == s]
        assert all(math.isclose(r["target"], targets[s], abs_tol=1e-6) and r["source_size"] == sizes[s] for r in mine)
        assert abs(sum(r["copies"] * r["size"] for r in mine) - targets[s]) <= 41
        assert all(0 <= r["copies"] <= 2 for r in mine)


def test_reruns_agree_and_rows_repeat(documents, words):
    rows = [(i, words(5, i), "ab"[i % 2]) for i in range(60)] + [(1, words(5, 1), "b")]
    first = sorted(mixing.mix_documents(documents(rows)).collect())
    assert first == sorted(mixing.mix_documents(documents(reversed(rows)).repartition(7)).collect())
    assert len(first) > len({r["doc_id"] for r in first})


def test_nothing_to_mix(documents):
    assert mixing.mix_plan(documents([])).count() == 0
    assert [r["copies"] for r in mixing.mix_plan(documents([(1, None, None)])).collect()] == [0]


def test_columns_called_like_helpers_stay(spark):
    names = ["doc_id", "source", "text", "taken", "copies", "_copies", "row_key", "_key", "toxicity", "_h"]
    rows = spark.createDataFrame([(i, "a", f"some words {i}", *["clash"] * 7) for i in range(20)], names)
    mixed = mixing.mix_documents(rows)
    assert mixed.columns == names and {r.taken for r in mixed.collect()} == {"clash"}
    kept = near_copies.keep_first_copies(rows)
    assert kept.columns == names and kept.count() == 20
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(rows, labels).columns == names
