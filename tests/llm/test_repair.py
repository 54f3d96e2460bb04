import hashlib
import heapq
import random

import pytest

from refundline.llm import repair

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def least_edits(codes):
    """Cheapest edits by trying all of them, cheapest and then ASCII-least first."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, i, last = heapq.heappop(waiting)
        if i == len(codes) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        heapq.heappush(waiting, (cost + 3, audit + "I", i, DUE[last]))
        if i < len(codes):
            code, extra = codes[i].lower(), 3 * codes[i].isupper()
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, last))
            if code != "x":
                heapq.heappush(waiting, (cost + 3 + extra, audit + "R", i + 1, DUE[last]))
                if code == DUE[last] or (code == "s" and last == ""):
                    heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, code))


def test_edits_equal_a_search_over_all():
    rng = random.Random(4)
    for n in [*range(12)] * 60 + [70, 300]:
        codes = "".join(rng.choices("suaoSUAOx", [2, 6, 6, 1, 1, 2, 2, 1, 2], k=n))
        cost, edits = repair.cheapest_edits(codes)
        assert (cost, "".join(edits)) == least_edits(codes), codes


TURN = "conv_id long, turn int, role string, text string, code string, position string"


@pytest.mark.parametrize("block", [1 << 16, 2])
def test_conversations_are_repaired(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    # Made-up turns: one sound conversation, and others with each kind of fault.
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.\n")],
        2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (5, "assistant", "So")],
        3: [(None, None, None), (1, "tool", "Done."), (3, "user", "Thanks.")],
        4: [(0, "user", "  \n")],
        None: [(0, "assistant", "Yes?"), (1, "user", "No.")],
    }
    rows = [(c, *t, "clash", "clash") for c, turns in talks.items() for t in turns]
    turns = spark.createDataFrame(rows, TURN)
    wanted = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.digest_repairs(turns, wanted).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.\n")),
        2: (4, 0, 1, 1, 1, 7, "KDK", digest("user:Hi!", "assistant:So")),
        3: (1, 1, 0, 0, 2, 10, "DRR", digest("user:Done.", "assistant:Thanks.")),
        4: (0, 1, 0, 0, 0, 4, "D", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 6, "IKKI", digest("user:", "assistant:Yes?", "user:No.", "assistant:")),
    }


def test_no_turns(spark):
    none = spark.createDataFrame([], TURN)
    assert repair.digest_repairs(none, none).count() == 0
