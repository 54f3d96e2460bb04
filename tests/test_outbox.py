"""The message sender: groups of ten, resends within the window dropped, refused messages sent again."""

import datetime as dt
import os
from collections import Counter

from refundline.streaming.outbox import OUTBOX_SCHEMA, deliver, delivered, run_sender

T0 = dt.datetime(2026, 11, 16, 12, 0, 0)


def land(spark, folder, name, rows, minute):
    """Write ``rows`` as one Parquet file ``<name>.parquet`` directly in the outbox folder."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{name}")
    spark.createDataFrame(rows, OUTBOX_SCHEMA).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(staging, part), target)
    t = (T0 + dt.timedelta(minutes=minute)).timestamp()
    os.utime(target, (t, t))


def test_sender_groups_and_drops_resends(spark, scratch):
    outbox, state = os.path.join(scratch, "outbox"), os.path.join(scratch, "state")
    # Made-up resolution messages: 23 distinct IDs, then a resend of three of them two minutes
    # later (dropped) and of one of them over an hour later (outside the window, sent again).
    first = [(f"ICN{i:03d}-001", f'{{"n":{i}}}', T0 + dt.timedelta(seconds=i)) for i in range(23)]
    land(spark, outbox, "a", first, 0)
    run_sender(spark, outbox, state)
    land(spark, outbox, "b", [(f"ICN{i:03d}-001", "again", T0 + dt.timedelta(minutes=2)) for i in range(3)], 1)
    # The watermark moves after each batch, and seen IDs past it are evicted at the end of the
    # next batch: two messages an hour on let the earlier IDs expire before the late resend.
    land(spark, outbox, "c", [("ICN999-001", "tick", T0 + dt.timedelta(hours=1))], 2)
    land(spark, outbox, "d", [("ICN998-001", "tick", T0 + dt.timedelta(hours=1, seconds=1))], 3)
    land(spark, outbox, "e", [("ICN000-001", "later", T0 + dt.timedelta(hours=1, seconds=2))], 4)
    sent = run_sender(spark, outbox, state).collect()
    ids = Counter(r.dedup_id for r in sent)
    assert ids["ICN000-001"] == 2 and all(ids[f"ICN{i:03d}-001"] == 1 for i in range(1, 23))
    assert "again" not in {r.body for r in sent}
    sizes = Counter(r.group_id for r in sent)
    assert max(sizes.values()) <= 10
    first_batch = sorted(n for g, n in sizes.items() if g.startswith("0-"))
    assert first_batch == [3, 10, 10]
    assert all(sorted(r.entry_id for r in sent if r.group_id == g) == list(range(n)) for g, n in sizes.items())


def test_refused_messages_are_sent_again_and_taken_ones_are_not(spark, scratch):
    outbox, state, queue = (os.path.join(scratch, name) for name in ("outbox", "state", "queue"))
    os.makedirs(queue)

    def send(group_id, entries, down=()):
        """A made-up queue: each message taken is a line of a file; one message is refused at first, one group fails."""
        tried = os.path.join(queue, f"tried-{group_id}")
        first = not os.path.exists(tried)
        open(tried, "a").close()
        if first and group_id == "0-1":
            raise ConnectionError("made up")
        refused = {e["entry_id"]: "refused" for e in entries if e["dedup_id"] in down or first and e["dedup_id"] == "id-3"}
        with open(os.path.join(queue, f"taken-{group_id}"), "a") as taken:
            taken.writelines(e["dedup_id"] + "\n" for e in entries if e["entry_id"] not in refused)
        return refused

    def taken():
        return Counter(line.strip() for f in os.listdir(queue) if f.startswith("taken") for line in open(os.path.join(queue, f)))

    assert deliver(spark, state, send).count() == 0 and delivered(spark, state) is None
    land(spark, outbox, "a", [(f"id-{i}", "{}", T0) for i in range(25)], 0)
    run_sender(spark, outbox, state)
    left = deliver(spark, state, lambda group, entries: send(group, entries, down=("id-7",)), attempts=2).collect()
    assert [(r.dedup_id, r.error, r.attempts) for r in left] == [("id-7", "refused", 2)]
    assert taken() == Counter(f"id-{i}" for i in range(25) if i != 7)
    land(spark, outbox, "b", [("late", "{}", T0)], 1)
    run_sender(spark, outbox, state)
    assert deliver(spark, state, send).count() == 0
    everything = Counter([*(f"id-{i}" for i in range(25)), "late"])
    assert taken() == everything == Counter(r.dedup_id for r in delivered(spark, state).collect())
    assert deliver(spark, state, send).count() == 0 and taken() == everything
