"""The latest-body table: upserts are merged once they outnumber its rows."""

import datetime as dt
import os

from refundline.streaming import queue

T0 = dt.datetime(2026, 11, 16, 12, 0, 0)
ROW = "message_id string, body string, sent_ts timestamp, deliveries bigint"


def test_reading_takes_as_long_as_there_are_keys(spark, scratch):
    paths, want, merged = queue.QueuePaths(scratch), {}, 0
    assert queue.read_latest(spark, paths) is None and not queue.compact_latest(spark, paths)
    for batch in range(12):
        # Made-up upserts: four keys a batch, of ten in all.
        changed = {f"m{(batch * 3 + i) % 10}": f"body {batch}" for i in range(4)}
        rows = spark.createDataFrame([(k, v, T0, batch) for k, v in changed.items()], ROW).coalesce(1)
        queue.upsert_batches(paths)(rows, batch)
        queue.upsert_batches(paths)(rows, batch)
        want |= changed
        merged += queue.compact_latest(spark, paths)
        table = queue.read_latest(spark, paths)
        assert {r.message_id: r.body for r in table.collect()} == want
        assert table.count() == len(want)
        waiting = queue.upserts_since(spark, paths)
        assert not os.path.exists(waiting) or spark.read.parquet(waiting).count() <= len(want)
    assert 3 <= merged < 12
