"""The changelog of orders per status against one message at a time."""

import os
from collections import Counter

from rillet.plans import orders, streams
from rillet.streaming.jobs import StatusChangelog, run_until_done, status_changelog_job
from tests.helpers import assert_same_rows
from tests.test_streaming import hidden_then_show, scratch, stage, stream_of

__all__ = ["scratch"]


def steps(spark, data_dir):
    messages = {(m.timestamp, m.partition, m.offset): m for m in
                orders.order_fields(spark.read.parquet(f"{data_dir}/order_messages.parquet"), "timestamp").collect()}
    in_force, counts = {}, Counter()
    for _, m in sorted(messages.items()):
        before = in_force.get(m.id)
        if before and m.ts < before.ts:
            continue
        in_force[m.id] = m
        if before and before.status == m.status:
            continue
        for status, step in ([(before.status, -1)] if before else []) + [(m.status, 1)]:
            old, new = counts[status], counts[status] + step
            counts[status] = new
            changes = [("+I", new)] if not old else [("-D", old)] if not new else [("-U", old), ("+U", new)]
            yield from ((m.partition, m.offset, status, op, n) for op, n in changes)


def test_changelog_over_batches_and_a_restart(spark, odd_dir, scratch):
    expected = list(steps(spark, odd_dir))
    assert_same_rows(streams.order_status_changelog(spark, odd_dir).collect(), expected)

    _, paths = stage(odd_dir, "order_messages", ["timestamp", "partition", "offset"], 3)
    for i, path in enumerate(paths):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files become batches in this order
    folder, show = hidden_then_show(paths, 1)
    tables = StatusChangelog(spark, scratch)
    run_until_done(status_changelog_job(stream_of(spark, odd_dir, "order_messages", folder), tables, f"{scratch}/cp"))
    show()
    run_until_done(status_changelog_job(stream_of(spark, odd_dir, "order_messages", folder), tables, f"{scratch}/cp"))
    assert_same_rows(tables.steps.changes().select("partition", "offset", "status", "op", "cnt").collect(), expected)
