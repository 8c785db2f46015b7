"""Versions of SKUs on a stream against one change at a time."""

import os

from pyspark.sql import functions as F

from rillet.operators.cdc import decode_changes, typed_changes
from rillet.plans import changes, streams
from rillet.streaming.jobs import run_until_done
from rillet.streaming.sinks import KeyedTable
from rillet.streaming.warehouse import history_job
from tests.helpers import assert_same_rows
from tests.test_streaming import hidden_then_show, scratch, stage, stream_of

__all__ = ["scratch"]


def versions(spark, data_dir, topic, spec):
    """``(key, version, *columns, valid_from, valid_to)``"""
    records = spark.read.parquet(f"{data_dir}/db_changes.parquet").where(F.col("topic") == changes.TOPIC_PREFIX + topic)
    own = {(c.key, c.offset): c for c in typed_changes(decode_changes(records), spec).collect()}
    found = {}
    for (key, _), c in sorted(own.items()):
        known = found.setdefault(key, [])
        last = known[-1] if known and known[-1][-1] is None else None
        image = [c[name] for name, _, _ in spec]
        new = c.op != "d" and (last is None or last[2:-2] != image)
        if last and (new or c.op == "d"):
            last[-1] = c.record_time
        if new:
            known.append([key, len(known) + 1, *image, c.record_time, None])
    return [tuple(v) for known in found.values() for v in known]


def test_sku_history(spark, small_dir):
    expected = [v[2:3] + v[1:2] + v[3:] for v in versions(spark, small_dir, "dim_sku", changes.SKU)]
    assert_same_rows(streams.sku_history(spark, small_dir).collect(), expected)


def test_order_history_over_batches_and_a_restart(spark, odd_dir, scratch):
    expected = versions(spark, odd_dir, "order_info", changes.ORDER)
    assert max(v[1] for v in expected) > 2 and any(v[-1] for v in expected)
    topic = changes.TOPIC_PREFIX + "order_info"
    _, paths = stage(odd_dir, "db_changes", ["timestamp", "partition", "offset"], 4)
    for i, path in enumerate(paths):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files become batches in this order
    folder, show = hidden_then_show(paths, 2)
    table = KeyedTable(spark, scratch, ["key", "version"], snapshot_every=2)
    run_until_done(history_job(stream_of(spark, odd_dir, "db_changes", folder), table, f"{scratch}/cp", topic, changes.ORDER))
    show()
    run_until_done(history_job(stream_of(spark, odd_dir, "db_changes", folder), table, f"{scratch}/cp", topic, changes.ORDER))
    assert_same_rows(table.current().select("key", "version", *[name for name, _, _ in changes.ORDER], "valid_from", "valid_to").collect(), expected)
