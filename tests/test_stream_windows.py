"""Groups and sessions on a stream, cut into batches and stopped in between,
against the bounded jobs over the whole log."""

import os
import re

from rillet.plans import access, streams
from rillet.streaming.jobs import AccessWindows, access_windows_stream_job, run_until_done
from rillet.streaming.sinks import KeyedTable
from tests.helpers import assert_same_rows
from tests.test_streaming import hidden_then_show, scratch, stage, stream_of

__all__ = ["scratch"]


def expected(spark, data_dir):
    for r in access.count_window_domain(spark, data_dir).collect():
        yield "domain", r.domain, r.group_no, r.first_seq, r.last_seq, None, None, r.traffic, 5
    for r in access.count_window_global(spark, data_dir).collect():
        yield "log", None, r.group_no, r.first_seq, r.last_seq, None, None, r.traffic, 5
    for r in access.session_traffic(spark, data_dir).collect():
        yield "session", None, None, None, None, r.session_start, r.session_end, r.traffic, r.rows


def test_stored_log(spark, odd_dir):
    assert_same_rows(streams.access_windows_stream(spark, odd_dir).collect(), list(expected(spark, odd_dir)))


def test_batches_and_a_restart(spark, odd_dir, scratch):
    _, paths = stage(odd_dir, "access_lines", ["seq"], 5)
    for i, path in enumerate(paths):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files become batches in this order
    folder, show = hidden_then_show(paths, 2)
    tables = AccessWindows(spark, scratch)
    tables.groups.snapshot_every = tables.open_groups.snapshot_every = tables.sessions.snapshot_every = 2
    run_until_done(access_windows_stream_job(stream_of(spark, odd_dir, "access_lines", folder), tables, f"{scratch}/cp"))
    show()
    run_until_done(access_windows_stream_job(stream_of(spark, odd_dir, "access_lines", folder), tables, f"{scratch}/cp"))
    assert_same_rows(streams.access_windows(tables).collect(), list(expected(spark, odd_dir)))


def test_snapshots_replace_older_batches(spark, scratch):
    table = KeyedTable(spark, scratch, ["k"], snapshot_every=3)
    for batch in range(8):
        rows = spark.createDataFrame([(batch % 3, batch), (9, batch)], "k int, v int")
        table.write(rows, batch, deleted=rows.v == 6)
    wanted = [(1, 7), (2, 5), (9, 7)]  # key 0 went with batch 6
    assert_same_rows(table.current().collect(), wanted)
    plan = table.current()._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*commit_batch#\d+ > 5\)", plan)  # the rest comes from the snapshot
    assert_same_rows(table.current(before_batch=6).collect(), [(0, 3), (1, 4), (2, 5), (9, 5)])
    again = spark.createDataFrame([(2, 70)], "k int, v int")
    table.write(again, 7)  # a replayed batch replaces its first attempt
    assert_same_rows(table.current().collect(), [(1, 4), (2, 70)])
