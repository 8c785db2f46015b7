"""Streams over several micro-batches, with a stop and restart, give the
same tables as the bounded jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.operators.cdc import change_rows, decode_changes
from rillet.plans import changes, live, words
from rillet.streaming.jobs import (
    archive_lines_job, change_table_job, live_stats_job, run_until_done, word_count_stream_job, word_hash_job,
)
from rillet.streaming.sinks import HashTable, KeyedTable
from tests.helpers import assert_same_rows


def stage(src_dir, name, order, n_files, descending=False):
    """Copy a table into ``n_files`` parquet files cut along ``order``."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    table = table.sort_by([(c, "descending" if descending else "ascending") for c in order])
    out = tempfile.mkdtemp(prefix=f"stage-{name}-")
    step = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        part = table.slice(i * step, step)
        p = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(part, p)
        paths.append(p)
    return table.schema, paths


def hidden_then_show(paths, visible):
    """Move files beyond the first ``visible`` out of the stream folder."""
    base = os.path.dirname(paths[0])
    later = tempfile.mkdtemp(prefix="later-")
    for p in paths[visible:]:
        os.rename(p, os.path.join(later, os.path.basename(p)))

    def show():
        for p in paths[visible:]:
            os.rename(os.path.join(later, os.path.basename(p)), p)

    return base, show


def stream_of(spark, schema_dir, name, folder):
    schema = spark.read.parquet(f"{schema_dir}/{name}.parquet").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_word_count_stream_restart(spark, odd_dir, scratch):
    _, paths = stage(odd_dir, "word_records", ["timestamp", "partition", "offset"], 5)
    folder, show = hidden_then_show(paths, 2)
    table = KeyedTable(spark, f"{scratch}/wc", ["word"])
    run_until_done(word_count_stream_job(stream_of(spark, odd_dir, "word_records", folder), table, f"{scratch}/cp"))
    show()
    run_until_done(word_count_stream_job(stream_of(spark, odd_dir, "word_records", folder), table, f"{scratch}/cp"))
    expected = words.count_words(words.word_records(spark, odd_dir), lower=True).collect()
    assert_same_rows(table.current().select("word", "count").collect(), expected)


def test_word_hash_restart(spark, odd_dir, scratch):
    _, paths = stage(odd_dir, "word_records", ["timestamp", "partition", "offset"], 4)
    folder, show = hidden_then_show(paths, 1)
    store = HashTable(spark, f"{scratch}/hash")
    run_until_done(word_hash_job(stream_of(spark, odd_dir, "word_records", folder), store, f"{scratch}/cp"))
    show()
    run_until_done(word_hash_job(stream_of(spark, odd_dir, "word_records", folder), store, f"{scratch}/cp"))
    got = store.read().select("field", F.col("value").cast("bigint")).collect()
    assert_same_rows(got, words.case_sensitive_counts(spark, odd_dir).collect())


def test_live_stats_stream_equals_batch(spark, odd_dir, scratch):
    _, paths = stage(odd_dir, "live_event_records", ["timestamp", "partition", "offset"], 4)
    table = KeyedTable(spark, f"{scratch}/stats", ["ts", "category", "province"])
    state = KeyedTable(spark, f"{scratch}/state", ["name"])
    folder = os.path.dirname(paths[0])
    run_until_done(live_stats_job(stream_of(spark, odd_dir, "live_event_records", folder), table, state, f"{scratch}/cp"))
    assert_same_rows(table.current().select("ts", "category", "province", "cnt").collect(),
                     live.live_stats_per_minute(spark, odd_dir).collect())


def test_ods_order_info_stream(spark, odd_dir, scratch):
    # Cut by record time, so copies and cross-partition records spread over batches.
    _, paths = stage(odd_dir, "db_changes", ["timestamp"], 5)
    folder = os.path.dirname(paths[0])
    table = KeyedTable(spark, f"{scratch}/ods", ["key"], ["offset", "partition"], ["dt"], order_across_batches=True)

    def prepare(records):
        c = decode_changes(records).where(F.col("topic") == F.lit("shopdb.shop.order_info"))
        rows = change_rows(c, changes.ORDER)
        return rows.withColumn("dt", F.date_format(F.from_utc_timestamp(F.timestamp_millis("ts"), "GMT+8"), "yyyy-MM-dd"))

    run_until_done(change_table_job(stream_of(spark, odd_dir, "db_changes", folder), table, f"{scratch}/cp", prepare))
    names = [n for n, _, _ in changes.ORDER]
    snap = table.compact(f"{scratch}/snapshot")
    assert_same_rows(snap.select(*names, "dt").collect(), changes.ods_order_info(spark, odd_dir).collect())
    assert set(os.listdir(f"{scratch}/snapshot")) >= {f"dt={r.dt}" for r in snap.select("dt").distinct().collect()}


def test_archive_restart(spark, odd_dir, scratch):
    _, paths = stage(odd_dir, "access_lines", ["seq"], 3)
    folder, show = hidden_then_show(paths, 1)
    out = f"{scratch}/files"
    run_until_done(archive_lines_job(stream_of(spark, odd_dir, "access_lines", folder), out, f"{scratch}/cp", 200))
    show()
    run_until_done(archive_lines_job(stream_of(spark, odd_dir, "access_lines", folder), out, f"{scratch}/cp", 200))
    got = spark.read.option("lineSep", "\n").text(out).collect()
    expected = [(r.line,) for r in spark.read.parquet(f"{odd_dir}/access_lines.parquet").collect()]
    assert_same_rows(got, expected)


def test_warehouse_stream_equals_batch(spark, odd_dir, scratch):
    from rillet.streaming.warehouse import WarehouseTables, warehouse_stream_job

    _, paths = stage(odd_dir, "db_changes", ["timestamp", "partition", "offset"], 4)
    folder, show = hidden_then_show(paths, 2)
    tables = WarehouseTables(spark, f"{scratch}/wh")
    run_until_done(warehouse_stream_job(stream_of(spark, odd_dir, "db_changes", folder), tables, f"{scratch}/cp"))
    show()
    run_until_done(warehouse_stream_job(stream_of(spark, odd_dir, "db_changes", folder), tables, f"{scratch}/cp"))
    assert_same_rows(tables.ods_sku().collect(), changes.ods_sku(spark, odd_dir).collect())
    assert_same_rows(tables.ods_order_detail().collect(), changes.ods_order_detail(spark, odd_dir).collect())
    assert_same_rows(tables.dwd_order_detail().select(*changes.dwd_order_detail(spark, odd_dir).columns).collect(),
                     changes.dwd_order_detail(spark, odd_dir).collect())
    assert_same_rows(tables.ads_province_daily_sales().select("dt", "province_id", "sales", "details", "orders").collect(),
                     changes.ads_province_daily_sales(spark, odd_dir).collect())


def test_keyed_state_streams_equal_batch(spark, odd_dir, scratch):
    from rillet.plans import access
    from rillet.streaming.jobs import average_every_stream_job, running_concat_stream_job, ttl_counter_stream_job

    _, paths = stage(odd_dir, "live_event_records", ["timestamp", "partition", "offset"], 3)
    folder = os.path.dirname(paths[0])
    ttl = KeyedTable(spark, f"{scratch}/ttl", ["partition", "offset"])
    run_until_done(ttl_counter_stream_job(stream_of(spark, odd_dir, "live_event_records", folder), ttl, f"{scratch}/cp1"))
    assert_same_rows(ttl.current().select("partition", "offset", "userid", "count").collect(),
                     live.ttl_counter(spark, odd_dir).collect())
    cat = KeyedTable(spark, f"{scratch}/cat", ["userid"])
    run_until_done(running_concat_stream_job(stream_of(spark, odd_dir, "live_event_records", folder), cat, f"{scratch}/cp2"))
    assert_same_rows(cat.current().select("userid", "concat", "rows").collect(),
                     live.running_type_concat(spark, odd_dir).collect())

    _, apaths = stage(odd_dir, "access_lines", ["seq"], 3)
    lines = stream_of(spark, odd_dir, "access_lines", os.path.dirname(apaths[0]))
    valid = access.valid_rows(access.parse_access_lines(lines))
    avg = KeyedTable(spark, f"{scratch}/avg", ["domain", "group_no"])
    run_until_done(average_every_stream_job(valid, avg, f"{scratch}/cp3"))
    assert_same_rows(avg.current().select("domain", "group_no", "avg_traffic").collect(),
                     access.average_every_three(spark, odd_dir).collect())


def test_window_sums_stream_with_side_output(spark, odd_dir, scratch):
    from rillet.plans import access
    from rillet.streaming.jobs import window_sums_stream_job

    _, paths = stage(odd_dir, "access_lines", ["seq"], 4)
    folder, show = hidden_then_show(paths, 2)

    def valid():
        return access.valid_rows(access.parse_access_lines(stream_of(spark, odd_dir, "access_lines", folder)))

    for grace in (0, 60_000):
        sums = KeyedTable(spark, f"{scratch}/sums{grace}", ["domain", "window_start"])
        late = KeyedTable(spark, f"{scratch}/late{grace}", ["seq"])
        state = KeyedTable(spark, f"{scratch}/state{grace}", ["name"])
        run_until_done(window_sums_stream_job(valid(), sums, late, state, f"{scratch}/cp{grace}", grace_ms=grace))
        if grace == 0:
            show()
            run_until_done(window_sums_stream_job(valid(), sums, late, state, f"{scratch}/cp{grace}", grace_ms=grace))
        rows = access.access_rows(spark, odd_dir)
        assert_same_rows(sums.current().select("domain", "window_start", "window_end", "traffic", "rows").collect(),
                         access.window_sums_on_time(rows, grace).collect())
        assert_same_rows(late.current().select("seq", "domain", "time", "traffic", "window_start", "watermark").collect(),
                         access.late_rows(rows, grace).collect())


def test_redelivered_copies_in_later_batches(spark, odd_dir, scratch):
    # Change order: offset 6 is newer than offset 5; offset 5 is delivered again later.
    t = KeyedTable(spark, f"{scratch}/kt", ["key"], ["offset", "partition"], order_across_batches=True)
    t.write(spark.createDataFrame([("1", 5, 0, "A"), ("1", 6, 0, "B")], "key string, offset long, partition int, v string"), 0)
    t.write(spark.createDataFrame([("1", 5, 0, "A")], "key string, offset long, partition int, v string"), 1)
    assert [r.v for r in t.current().collect()] == ["B"]

    table = pq.read_table(f"{odd_dir}/word_records.parquet").sort_by([("timestamp", "ascending")])
    folder = tempfile.mkdtemp(prefix="redeliver-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0000.parquet"))
    # The second file repeats the last 50 records of the first before the rest.
    pq.write_table(table.slice(half - 50, table.num_rows - half + 50), os.path.join(folder, "part-0001.parquet"))
    wc = KeyedTable(spark, f"{scratch}/wc", ["word"])
    run_until_done(word_count_stream_job(stream_of(spark, odd_dir, "word_records", folder), wc, f"{scratch}/cp"))
    expected = words.count_words(words.word_records(spark, odd_dir), lower=True).collect()
    assert_same_rows(wc.current().select("word", "count").collect(), expected)


def test_every_n_fold_matches_plain_loop():
    import pandas as pd

    from rillet.streaming.state import every_n_mean_fold

    fold = every_n_mean_fold(3)
    state, got = None, []
    batches = [[1.0, 7.0], [7.0, 4.0, 2.0, 4.0, 9.0], [], [1.0]]
    for b in batches:
        if not b:
            continue
        state, out = fold(("k1",), state, pd.DataFrame({"traffic": b}))
        got += list(zip(out["group_no"], out["avg_traffic"]))
    assert got == [(1, 5.0), (2, 10 / 3)]
    assert state == (2, 10.0, 2)


def test_applying_a_batch_twice_changes_nothing(spark, odd_dir, scratch):
    t = KeyedTable(spark, f"{scratch}/twice", ["key"], ["offset", "partition"], order_across_batches=True)
    c = decode_changes(spark.read.parquet(f"{odd_dir}/db_changes.parquet"))
    rows = change_rows(c.where(F.col("topic") == "shopdb.shop.product"), changes.PRODUCT).withColumnRenamed("_delete", "is_deleted")
    t.write(rows, 0, deleted=F.col("is_deleted"))
    first = t.current().collect()
    t.write(rows, 0, deleted=F.col("is_deleted"))
    t.write(rows, 1, deleted=F.col("is_deleted"))
    assert_same_rows(t.current().collect(), first)
    names = [n for n, _, _ in changes.PRODUCT]
    assert_same_rows(t.current().select(*names).collect(), changes.cdc_materialize_products(spark, odd_dir).collect())


def test_keyed_timers_stream(spark, odd_dir, scratch):
    import datetime as dt

    import pyarrow as pa

    from rillet.streaming.jobs import keyed_timers_stream_job

    schema, paths = stage(odd_dir, "live_event_records", ["timestamp", "partition", "offset"], 3)
    # A made-up marker record far in the future, with no user, flushes the pending timers.
    marker = pa.table({
        "key": pa.array([None], pa.binary()), "value": pa.array([b"{}"], pa.binary()),
        "topic": ["live_events"], "partition": pa.array([99], pa.int32()), "offset": pa.array([0], pa.int64()),
        "timestamp": pa.array([dt.datetime(2030, 1, 1)], schema.field("timestamp").type),
        "timestampType": pa.array([0], pa.int32()),
    }).select(schema.names).cast(schema)
    pq.write_table(marker, os.path.join(os.path.dirname(paths[0]), "part-9999.parquet"))
    table = KeyedTable(spark, f"{scratch}/timers", ["userid", "fire_time"])
    run_until_done(keyed_timers_stream_job(stream_of(spark, odd_dir, "live_event_records", os.path.dirname(paths[0])),
                                           table, f"{scratch}/cp"))
    assert_same_rows(table.current().select("userid", "fire_time").collect(), live.keyed_timers(spark, odd_dir).collect())


class CrashAfterWrite(KeyedTable):
    """A keyed table whose first write of one batch fails right after the
    data is written, as a crash before the stream commits would."""

    def __init__(self, *args, crash_batch=1, **kwargs):
        super().__init__(*args, **kwargs)
        self.crash_batch = crash_batch
        self.crashed = False

    def write(self, rows, batch_id, deleted=None):
        super().write(rows, batch_id, deleted)
        if batch_id == self.crash_batch and not self.crashed:
            self.crashed = True
            raise RuntimeError("made-up crash between the sink write and the commit")


def test_crash_between_write_and_commit(spark, odd_dir, scratch):
    _, paths = stage(odd_dir, "word_records", ["timestamp", "partition", "offset"], 4)
    folder = os.path.dirname(paths[0])
    table = CrashAfterWrite(spark, f"{scratch}/wc", ["word"])
    with pytest.raises(Exception):
        run_until_done(word_count_stream_job(stream_of(spark, odd_dir, "word_records", folder), table, f"{scratch}/cp"))
    assert table.crashed
    run_until_done(word_count_stream_job(stream_of(spark, odd_dir, "word_records", folder), table, f"{scratch}/cp"))
    expected = words.count_words(words.word_records(spark, odd_dir), lower=True).collect()
    assert_same_rows(table.current().select("word", "count").collect(), expected)
