"""Physical plans keep the properties the jobs are built for."""

import contextlib
import io
import re
import tempfile

import pytest

from rillet.operators.tables import partitioned_write
from rillet.plans import access, app_events, changes, live, orders, words


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDTF")


def top_join(text):
    """The first join in the printed tree: the one that sees the facts."""
    return next(line for line in text.splitlines() if "Join" in line)


def test_ordered_windows_are_bucketed(spark, small_dir):
    for job in (access.running_traffic_total, access.count_window_global, access.watermark_trace, live.ttl_counter):
        text = plan_text(job(spark, small_dir))
        assert re.search(r"hashpartitioning\([^)]*_bkt", text), job.__name__


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(app_events.user_event_counts(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("key:" not in s and "timestampType" not in s for s in schemas)


def test_partition_filters_reach_the_scan(spark, small_dir):
    path = tempfile.mkdtemp(prefix="orders-by-day-") + "/t"
    partitioned_write(orders.order_ingest_keyed(spark, small_dir), path, ["dt"], ["id"])
    text = plan_text(spark.read.parquet(path).where("dt = '20260601'"))
    assert re.search(r"PartitionFilters: \[[^\]]*dt", text)
