import os
import random
import re
from itertools import combinations

import pytest

from refundline.llm import near_copies


def brute(rows, words, percent):
    sets = {}
    for i, text, _ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(sets[i]), find(i)) for i in sets}


def edited(text, edits, seed):
    rng, w = random.Random(seed), text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"edit{rng.randrange(10**6)}"
    return " ".join(w)


@pytest.mark.parametrize("words_,percent,small", [(3, 90, 50), (3, 90, 12), (5, 80, 12)])
def test_groups_equal_brute_force(documents, words, monkeypatch, words_, percent, small):
    """Also with a low limit for small groups, so that later rounds have work."""
    monkeypatch.setattr(near_copies, "SMALL_GROUP", small)
    base, passage = words(120, 1), words(60, 2)
    rows = [(i, edited(base, i % 9, i), None) for i in range(40)]
    rows += [(100 + i, passage + " " + words(3 + i, 100 + i), None) for i in range(40)]
    rows += [(200 + i, words(9 + i // 4, 7) + " end" * (i % 3), None) for i in range(40)]
    chain = base
    for i in range(40):  # Each text adds one edit to the one before: neighbours are linked, far ones aren't.
        chain = edited(chain, 1, i)
        rows.append((400 + i, chain, None))
    rows += [(300, None, None), (301, "", None), (302, " \n", None), (303, "One two", None), (304, "one  TWO", None),
             (305, "Ö x y", None), (306, "ö x y", None), (307, base.upper(), None), (308, words(20_000, 3), None), (309, words(20_000, 3), None)]
    found = near_copies.group_texts(documents(rows), words_, percent).collect()
    assert {tuple(r) for r in found} == brute(rows, words_, percent)


def test_lists_of_ngrams_leave_the_disk_once_used(spark, documents, words, monkeypatch):
    """Blocks and differences take more room than the texts, so no copy of them outlasts its use."""
    monkeypatch.setattr(near_copies, "SMALL_GROUP", 12)
    written, materialize = [], near_copies.materialize

    def noted(rows):
        written.append(materialize(rows))
        return written[-1]

    monkeypatch.setattr(near_copies, "materialize", noted)
    base, passage = words(120, 1), words(60, 2)
    rows = [(i, edited(base, i % 9, i), None) for i in range(40)] + [(100 + i, passage + " " + words(3 + i, 100 + i), None) for i in range(40)]
    near_copies.group_texts(documents(rows), 5, 80).collect()
    bulky = [df for df in written if {"keys", "key", "differing", "gram"} & set(df.columns)]
    assert any("differing" in df.columns for df in bulky)
    assert not [path for df in bulky for path in df.inputFiles() if os.path.exists(path.removeprefix("file:"))]


def test_keys_of_two_members_are_found(spark):
    rows = [(k, m) for k in range(-20, 20) for m in range(k % 4)] + [(99, 1), (99, 1)]
    found = near_copies.shared_keys(spark.createDataFrame(rows, "key long, member long"))
    assert sorted(map(tuple, found.collect())) == sorted((k, m, k % 4) for k in range(-20, 20) if k % 4 > 1 for m in range(k % 4))


def test_texts_that_share_only_a_passage_are_not_compared(documents, words, monkeypatch):
    compared, compare = [], near_copies.compare

    def noted(groups, *args, **options):
        compared.append(groups.count())
        return compare(groups, *args, **options)

    monkeypatch.setattr(near_copies, "compare", noted)
    rows = [(i, f"{words(200, 10 + i)} {words(30, 1)}", None) for i in range(60)]
    rows.append((60, rows[0][1] + " end", None))
    found = near_copies.group_texts(documents(rows), 5, 80).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 60 for i in range(61)}
    assert compared == [1]


def test_one_document_of_each_group_stays(documents, words):
    rows = [(1, words(50, 1), "a"), (2, words(50, 1), "b"), (3, words(50, 2), "a"), (3, words(50, 2), "a"), (4, None, "a"), (5, "", "a")]
    kept = near_copies.keep_first_copies(documents(rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5]
    assert kept.columns == documents(rows).columns
    assert near_copies.group_texts(documents([])).count() == 0


def test_texts_without_or_with_shared_ids_stay(documents, words):
    """Ids may be missing, or name several texts; each text without a near copy stays."""
    text = [words(50, i) for i in range(8)]
    rows = [(None, text[0], "a"), (None, text[1], "a"), (None, text[1] + " end", "a"), (None, None, "a"), (None, None, "b"),
            (1, text[2], "a"), (1, text[3], "a"), (1, text[4], "a"), (2, text[4] + " end", "a"), (3, text[5], "a"), (None, text[5], "a")]
    kept = sorted((r["doc_id"] or 0, r["text"] or "") for r in near_copies.keep_first_copies(documents(rows)).collect())
    one_of_two = [t for i, t in kept if t.startswith(text[1])]
    assert len(one_of_two) == 1
    assert kept == sorted([(0, text[0]), (0, one_of_two[0]), (0, ""), (0, ""), *((1, t) for t in text[2:5]), (3, text[5])])
