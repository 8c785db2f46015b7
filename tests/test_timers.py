"""Timers on a stream against the whole input worked out at once."""

from datetime import timedelta

import pytest

from rillet.plans import orders, streams
from rillet.streaming import state
from rillet.streaming.jobs import run_until_done, table_stream, unpaid_order_stream_job
from rillet.streaming.sinks import KeyedTable
from tests.helpers import assert_same_rows
from tests.test_streaming import hidden_then_show, scratch, stage, stream_of


def unpaid(spark, data_dir):
    """The alerts by their definition, from all messages."""
    records = spark.read.parquet(f"{data_dir}/order_messages.parquet")
    clock = records.agg({"timestamp": "max"}).first()[0]
    by_order = {}
    for m in orders.order_fields(records, "timestamp").collect():
        by_order.setdefault(m.id, []).append(m)
    for order_id, messages in by_order.items():
        placed = min((m for m in messages if m.status == 0), key=lambda m: (m.timestamp, m.partition, m.offset), default=None)
        if placed is not None:
            due = placed.timestamp + timedelta(hours=24)
            if due < clock and not any(m.status in (1, 2) and m.timestamp <= due for m in messages):
                yield order_id, placed.user_id, placed.money, placed.timestamp, due


def test_alerts_of_the_stored_topic(spark, odd_dir):
    expected = list(unpaid(spark, odd_dir))
    assert expected
    assert_same_rows(streams.unpaid_order_alerts(spark, odd_dir).collect(), expected)


@pytest.mark.parametrize("descending", [False, True])
def test_alerts_over_batches_and_a_restart(spark, odd_dir, scratch, descending):
    _, paths = stage(odd_dir, "order_messages", ["timestamp", "partition", "offset"], 4, descending)
    folder, show = hidden_then_show(paths, 2)
    table = KeyedTable(spark, f"{scratch}/alerts", ["id"])
    for _ in range(2):  # the second run goes on from the checkpoint of the first
        run_until_done(unpaid_order_stream_job(stream_of(spark, odd_dir, "order_messages", folder), table, f"{scratch}/cp"))
        if _ == 0:
            show()
    assert_same_rows(table.current().select("id", "user_id", "money", "placed_at", "due_at").collect(), list(unpaid(spark, odd_dir)))


def test_orders_share_entries_of_the_state(spark, odd_dir, scratch, monkeypatch):
    """The store is accessed once per group of orders, not for each of them."""
    monkeypatch.setattr(state, "SHARDS", 3)
    table = KeyedTable(spark, f"{scratch}/alerts", ["id"])
    run_until_done(unpaid_order_stream_job(table_stream(spark, odd_dir, "order_messages"), table, f"{scratch}/cp"))
    assert_same_rows(table.current().select("id", "user_id", "money", "placed_at", "due_at").collect(), list(unpaid(spark, odd_dir)))
    with state.timer_state(spark):
        assert spark.read.format("statestore").option("stateVarName", "shard").load(f"{scratch}/cp").count() == 3
