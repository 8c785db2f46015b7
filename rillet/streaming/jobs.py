"""Streaming drivers for the jobs.

Each driver takes a streaming DataFrame in the shape of its table (a Kafka
source gives the message-log shape directly) and runs one micro-batch plan.
Stateful steps use Spark's state store through the checkpoint, or carry their
state in a keyed table read as of the previous batch, so every batch can be
replayed.  ``table_stream`` turns a stored table into a file stream for runs
and tests without a broker.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.time import ms_to_timestamp
from rillet.operators.keyed import latest_per_key
from rillet.operators.ordered import Running, ordinal, row_bucket, running_aggregates, time_bucket
from rillet.operators.windows import sessions
from rillet.plans.live import ARRIVAL, MINUTE_MS, WATERMARK_DELAY_MS, decode_live_events
from rillet.plans.words import count_words
from rillet.sources.tables import topic_records
from rillet.streaming.sinks import DELETED_COLUMN, HashTable, KeyedTable
from rillet.session import configure



def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream (new files become new batches)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[t]")  # a file source takes a single file only as a pattern


def run_until_done(query: StreamingQuery) -> None:
    """Wait until an available-now query has taken in all of its input; raises
    the query's error if it fails."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def _start(df_writer, checkpoint: str, available_now: bool, processing_time: str | None):
    w = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def deliver_once(records: DataFrame) -> DataFrame:
    """Drop redelivered copies of message-log records across micro-batches,
    however late they come.  The state holds the id of every record seen."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def upsert_each_batch(table: KeyedTable, prepare: Callable[[DataFrame, int], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(prepare(batch, batch_id), batch_id)

    return handle


# ---------------------------------------------------------------- words

def word_count_stream_job(
    records: DataFrame, table: KeyedTable, checkpoint: str, *, lower: bool = True,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Word counts kept in Spark's state store; each micro-batch upserts the
    words whose count changed (update mode) into ``table`` keyed by word.
    Redelivered records count once."""
    counts = count_words(deliver_once(records), lower=lower)
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_each_batch(table, lambda b, _: b))
    return _start(writer, checkpoint, available_now, processing_time)


def word_hash_job(
    records: DataFrame, store: HashTable, checkpoint: str, hash_name: str = "word_counts", **trigger
) -> StreamingQuery:
    """Case-sensitive word counts into a serving hash; offsets and counts are
    checkpointed together and totals (not increments) are written, so a
    restart gives the same hash."""
    counts = count_words(deliver_once(records), lower=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.put(batch.select(F.lit(hash_name).alias("hash"), F.col("word").alias("field"), F.col("count").alias("value")), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- live

def live_stats_job(
    records: DataFrame, table: KeyedTable, state: KeyedTable, checkpoint: str,
    delay_ms: int = WATERMARK_DELAY_MS, **trigger
) -> StreamingQuery:
    """Per-minute live statistics, upserted per batch.

    Lateness follows the per-arrival rule: each batch continues the greatest
    event time of all earlier batches (kept in ``state`` under the batch id),
    so the result does not depend on how the stream is cut into batches.
    Counts of touched keys are added to the totals as of the previous batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        events = decode_live_events(batch).where(
            F.col("event_time").isNotNull() & F.col("type").isNotNull() & F.col("province").isNotNull()
        )
        prev = state.current(before_batch=batch_id)
        carried = None
        if prev is not None:
            row = prev.where(F.col("name") == F.lit("max_event_ms")).select("value").first()
            carried = None if row is None else row[0]
        with_max = running_aggregates(
            events, ARRIVAL, {"_mb": Running(F.col("event_ms"), "max", inclusive=False)}, bucket=time_bucket("record_time")
        ).withColumn("_mb", F.greatest(F.col("_mb"), F.lit(carried).cast("bigint")))
        start = F.floor(F.col("event_ms") / F.lit(MINUTE_MS)).cast("bigint") * F.lit(MINUTE_MS)
        on_time = with_max.withColumn("_ws", start).where(
            ~F.coalesce(F.col("_ws") + F.lit(MINUTE_MS + delay_ms) <= F.col("_mb"), F.lit(False))
        )
        increments = on_time.groupBy(ms_to_timestamp("_ws").alias("ts"), F.col("type").alias("category"), "province").agg(
            F.count(F.lit(1)).alias("inc")
        )
        before = table.current(before_batch=batch_id)
        if before is None:
            totals = increments.select("ts", "category", "province", F.col("inc").alias("cnt"))
        else:
            totals = increments.join(before, ["ts", "category", "province"], "left").select(
                "ts", "category", "province", (F.coalesce(F.col("cnt"), F.lit(0)) + F.col("inc")).alias("cnt")
            )
        table.write(totals, batch_id)
        new_max = events.agg(F.max("event_ms")).first()[0]
        best = max([v for v in (carried, new_max) if v is not None], default=None)
        state.write(spark.createDataFrame([("max_event_ms", best)], "name string, value bigint"), batch_id)

    writer = deliver_once(records).writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- change feeds

def change_table_job(
    records: DataFrame, table: KeyedTable, checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame], **trigger
) -> StreamingQuery:
    """Upsert a change feed into a keyed table.  ``prepare`` turns a batch of
    records into ``key columns, values, offset, partition, _delete``; the
    latest change per key in the batch is written, deletes as delete markers.
    Offsets rise within a key's partition, so ``table`` should order by
    (offset, partition) across batches: then a redelivered old change in a
    later batch never outranks a newer one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        rows = prepare(topic_records(batch))
        marked = rows.withColumnRenamed("_delete", DELETED_COLUMN)
        table.write(marked, batch_id, deleted=F.col(DELETED_COLUMN))

    writer = records.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- archive

def archive_lines_job(
    lines: DataFrame, out_dir: str, checkpoint: str, max_records_per_file: int = 100_000, **trigger
) -> StreamingQuery:
    """Copy lines unchanged into UTF-8 text files.  The file sink logs each
    committed batch, so readers of ``out_dir`` see completed files only and a
    restart neither loses nor repeats a line; files roll per batch and every
    ``max_records_per_file`` rows.  A line must not itself contain a line
    break, which a text file cannot keep."""
    writer = (
        lines.select("line").writeStream.format("text")
        .option("path", out_dir)
        .option("maxRecordsPerFile", max_records_per_file)
    )
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- keyed state

def ttl_counter_stream_job(records: DataFrame, table: KeyedTable, checkpoint: str, ttl_ms: int = 10_000, **trigger):
    """Idle-expiring running counts per live user on a stream (state per
    user); rows land in ``table`` keyed by (partition, offset)."""
    from rillet.streaming.state import keyed_fold, ttl_count_fold

    events = decode_live_events(deliver_once(records)).where(F.col("userid").isNotNull()).withColumn(
        "_t", F.unix_millis("record_time"))
    out = keyed_fold(
        events.select("userid", "partition", "offset", "record_time", "_t"), ["userid"], ["record_time", "partition", "offset"],
        ttl_count_fold(ttl_ms), "partition int, offset long, userid string, count long", "last_ms long, count long",
    )
    writer = out.writeStream.outputMode("append").foreachBatch(upsert_each_batch(table, lambda b, _: b))
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def running_concat_stream_job(records: DataFrame, table: KeyedTable, checkpoint: str, **trigger):
    """Per-user list state of lower-cased categories; each batch upserts the
    users whose concatenation grew."""
    from rillet.streaming.state import concat_fold, keyed_fold

    events = decode_live_events(deliver_once(records)).where(F.col("userid").isNotNull() & F.col("type").isNotNull())
    out = keyed_fold(
        events.select("userid", "type", "partition", "offset", "record_time"), ["userid"], ["record_time", "partition", "offset"],
        concat_fold, "userid string, concat string, rows long", "concat string, rows long",
    )
    writer = out.writeStream.outputMode("append").foreachBatch(upsert_each_batch(table, lambda b, _: b))
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def average_every_stream_job(rows: DataFrame, table: KeyedTable, checkpoint: str, n: int = 3, **trigger):
    """Per-domain mean of every ``n`` rows in ``seq`` order, from a stream of
    valid access rows; value state is cleared after each full group."""
    from rillet.streaming.state import every_n_mean_fold, keyed_fold

    out = keyed_fold(
        rows.select("domain", "seq", "traffic"), ["domain"], ["seq"], every_n_mean_fold(n),
        "domain string, group_no long, avg_traffic double", "done long, psum double, pcount long",
    )
    writer = out.writeStream.outputMode("append").foreachBatch(upsert_each_batch(table, lambda b, _: b))
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- pipelines

def hot_products_stream_job(lines: DataFrame, store: HashTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Visit lines -> counts per UTC day and product name -> one serving hash
    per day named prefix + day.  Counts live in the state store; each batch
    overwrites the changed totals, so replays leave the hashes unchanged."""
    from rillet.plans.visits import daily_hashes, parse_visit_lines, visits_per_period

    named = parse_visit_lines(lines).where(F.col("name").isNotNull())
    counts = visits_per_period(named, "yyyyMMdd", "day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.put(daily_hashes(batch), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def fresh_lookup_job(
    lines: DataFrame, dim_loader: Callable[[SparkSession], DataFrame], table: KeyedTable, checkpoint: str, **trigger
) -> StreamingQuery:
    """Enrich each batch of visits against the dimension as it stands when the
    batch runs: the dimension is re-read per batch (a changed name is seen by
    the next batch), and the lookup is one set join, not a call per row."""
    from rillet.plans.visits import enrich_names, parse_visit_lines

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        table.write(enrich_names(parse_visit_lines(batch), dim_loader(spark)), batch_id)

    writer = lines.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def startup_etl_stream_job(
    records: DataFrame, ip_ranges: DataFrame, table: KeyedTable, quarantine: KeyedTable, checkpoint: str, **trigger
) -> StreamingQuery:
    """Raw app-event records -> quarantined malformed records and the
    deduplicated startup table keyed by record id.  A replayed batch rewrites
    the same ids, so each id is held once however often the job reruns."""
    from rillet.plans.app_events import malformed_records, startup_events
    from rillet.functions.json import with_json_object
    from rillet.sources.tables import record_text

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        r = with_json_object(batch.withColumn("_text", record_text("value")), "_text").persist()
        try:
            quarantine.write(malformed_records(r), batch_id)
            table.write(startup_events(r, ip_ranges), batch_id)
        finally:
            r.unpersist()

    writer = records.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def order_ingest_stream_job(records: DataFrame, table: KeyedTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Lenient order messages upserted by id, the greatest (ts, offset) wins;
    ``table`` should be keyed by id, ordered by (ts, offset) across batches
    and partitioned by dt, so an order moves to its latest version's day."""
    from rillet.plans.orders import parse_orders

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        latest = latest_per_key(parse_orders(batch), ["id"], ["ts", "offset"], ["user_id", "money", "status", "ts", "dt", "offset"])
        table.write(latest, batch_id)

    writer = records.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- continuous aggregates

def max_money_stream_job(lines: DataFrame, table: KeyedTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Largest visit amount per operating system, updated when a larger
    amount arrives (update mode; the state holds one maximum per os)."""
    from rillet.plans.visits import parse_visit_lines

    v = parse_visit_lines(lines).where(F.col("os").isNotNull())
    out = v.groupBy("os").agg(F.max("money").alias("max_money"))
    writer = out.writeStream.outputMode("update").foreachBatch(upsert_each_batch(table, lambda b, _: b))
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def distinct_per_period_stream_job(
    events: DataFrame, period: str, member: str, out_name: str, table: KeyedTable, checkpoint: str,
    keys: tuple[str, ...] = (), **trigger
) -> StreamingQuery:
    """Exact distinct ``member`` values per period (and keys) on a stream:
    pairs are deduplicated in the state store, then counted in update mode.
    Late rows still count in their own period; the state holds one entry per
    distinct (period, keys, member), which also makes redelivered records
    harmless."""
    pairs = events.select(period, *keys, member).dropDuplicates([period, *keys, member])
    out = pairs.groupBy(period, *keys).agg(F.count(F.lit(1)).alias(out_name))
    writer = out.writeStream.outputMode("update").foreachBatch(upsert_each_batch(table, lambda b, _: b))
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- a changelog that takes back old counts

class StatusChangelog:
    """The tables of ``status_changelog_job``: the version in force of each
    order, the number of orders per status, and the changelog itself."""

    def __init__(self, spark: SparkSession, root: str):
        self.orders = KeyedTable(spark, f"{root}/orders", ["id"])
        self.counts = KeyedTable(spark, f"{root}/counts", ["status"])
        self.steps = KeyedTable(spark, f"{root}/steps", ["partition", "offset", "status", "op"])


def status_changelog_job(records: DataFrame, tables: StatusChangelog, checkpoint: str, **trigger) -> StreamingQuery:
    """Keeps the number of orders per status current, and appends each change
    of a count to a changelog as in ``tables.steps``.

    A message takes effect unless its order already has a version with a
    greater ``ts``.  Within a batch, each order's messages find the version
    before them, and each status its count before them, by running aggregates
    in arrival order that start from the tables of the batch before."""
    from rillet.plans.orders import order_fields

    arrival = ["time", "partition", "offset"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        place = F.struct(*arrival)
        messages = order_fields(batch, "timestamp").select("id", "ts", "status", F.col("timestamp").alias("time"), "partition", "offset")
        before = tables.orders.current(before_batch=batch_id)
        if before is not None:  # the version in force comes before all messages of the batch
            touched = before.join(messages.select("id").distinct(), "id", "left_semi")
            messages = messages.withColumn("old", F.lit(False)).unionByName(touched.withColumn("old", F.lit(True)))
        else:
            messages = messages.withColumn("old", F.lit(False))
        order, hour = [F.col("old").cast("int") * -1, *arrival], F.when(F.col("old"), -1).otherwise(F.floor(F.unix_millis("time") / 3_600_000))
        seen = running_aggregates(messages, order, {"newest": Running(F.col("ts"), "max")}, bucket=hour, keys=["id"])
        in_force = seen.where(F.col("ts") == F.col("newest")).drop("newest")
        version = F.struct((~F.col("old")).alias("new"), *arrival, "status")
        moves = running_aggregates(in_force, order, {"last": Running(version, "max", inclusive=False)}, bucket=hour, keys=["id"]).persist()
        try:
            latest = latest_per_key(moves, ["id"], [~F.col("old"), *arrival], ["ts", "status", *arrival])
            moved = moves.where(~F.col("old") & (F.col("last").isNull() | ~F.col("last.status").eqNullSafe(F.col("status"))))
            steps = moved.where("last is not null").select(*arrival, F.col("last.status").alias("status"), F.lit(-1).alias("step")).unionByName(
                moved.select(*arrival, "status", F.lit(1).alias("step")))
            counted = running_aggregates(steps, arrival, {"cnt": Running(F.col("step"))}, bucket=time_bucket("time"), keys=["status"])
            counts = tables.counts.current(before_batch=batch_id)
            if counts is not None:
                held = counts.select(F.col("status").alias("_status"), F.col("cnt").alias("_held"))
                counted = counted.join(held, F.col("status").eqNullSafe(F.col("_status")), "left").withColumn(
                    "cnt", F.col("cnt") + F.coalesce("_held", F.lit(0)))
            counted = counted.select(*arrival, "status", "step", F.col("cnt").cast("bigint").alias("cnt")).persist()

            old, new = F.col("cnt") - F.col("step"), F.col("cnt")
            rows = F.when(old == 0, F.array(F.struct(F.lit("+I").alias("op"), new.alias("cnt")))).when(
                new == 0, F.array(F.struct(F.lit("-D").alias("op"), old.alias("cnt")))).otherwise(
                F.array(F.struct(F.lit("-U").alias("op"), old.alias("cnt")), F.struct(F.lit("+U").alias("op"), new.alias("cnt"))))
            tables.steps.write(counted.select("partition", "offset", "status", F.inline(rows)), batch_id)
            tables.counts.write(latest_per_key(counted, ["status"], arrival, ["cnt"]), batch_id)
            tables.orders.write(latest, batch_id)
            counted.unpersist()
        finally:
            moves.unpersist()

    writer = deliver_once(records).writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- groups and sessions that go on over batches

class AccessWindows:
    """The tables of ``access_windows_stream_job``: full groups, the group that
    each domain and the whole log have open, and all sessions so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.groups = KeyedTable(spark, f"{root}/groups", ["kind", "domain", "group_no"])
        self.open_groups = KeyedTable(spark, f"{root}/open-groups", ["kind", "domain"])
        self.sessions = KeyedTable(spark, f"{root}/sessions", ["session_start_ms"])


def count_groups(rows: DataFrame, size: int, before: DataFrame | None) -> DataFrame:
    """The groups of ``size`` consecutive rows per ``kind`` and ``domain`` that
    ``rows`` add to, going on from the groups left open in ``before``."""
    keys = ["kind", "domain"]
    numbered = ordinal(rows, ["seq"], bucket=row_bucket("seq"), keys=keys, name="_pos")
    same = F.col("kind").eqNullSafe(F.col("_kind")) & F.col("domain").eqNullSafe(F.col("_domain"))
    if before is None:
        carried = numbered.withColumn("_done", F.lit(0))
    else:
        done = (F.col("group_no") - 1) * size + F.col("rows")
        left = before.select(F.col("kind").alias("_kind"), F.col("domain").alias("_domain"), done.alias("_done"))
        carried = numbered.join(left, same, "left").withColumn("_done", F.coalesce("_done", F.lit(0)))
    parts = carried.groupBy(*keys, (F.floor((F.col("_done") + F.col("_pos") - 1) / size) + 1).cast("bigint").alias("group_no")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum("traffic").alias("traffic"), F.count("*").alias("rows"))
    if before is None:
        return parts
    touched = rows.select(F.col("kind").alias("_kind"), F.col("domain").alias("_domain")).distinct()
    return parts.unionByName(before.where("rows > 0").join(touched, same, "left_semi")).groupBy(*keys, "group_no").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.sum("traffic").alias("traffic"), F.sum("rows").alias("rows"))


def joined_sessions(intervals: DataFrame, gap_ms: int) -> DataFrame:
    """Joins sessions ``(session_start_ms, last_ms, traffic, rows, old)`` that
    lie no more than ``gap_ms`` apart."""
    order, hour = ["session_start_ms", "last_ms", "old"], F.floor(F.col("session_start_ms") / 3_600_000)
    reach = running_aggregates(intervals, order, {"_reach": Running(F.col("last_ms"), "max", inclusive=False)}, bucket=hour)
    starts = F.when(F.col("_reach").isNull() | (F.col("session_start_ms") - F.col("_reach") > gap_ms), F.col("session_start_ms"))
    whole = running_aggregates(reach.withColumn("_start", starts), order, {"_session": Running(F.col("_start"), "max")}, bucket=hour)
    return whole.groupBy(F.col("_session").alias("session_start_ms")).agg(
        F.max("last_ms").alias("last_ms"), F.sum("traffic").alias("traffic"), F.sum("rows").alias("rows"))


def access_windows_stream_job(
    lines: DataFrame, tables: AccessWindows, checkpoint: str, size: int = 5, gap_ms: int = 5_000, **trigger
) -> StreamingQuery:
    """Traffic per ``size`` rows of a domain, per ``size`` rows of the log and
    per session of activity, for lines that arrive in ``seq`` order.

    A group or session that a batch leaves open is read by the next.  Rows may
    be late by any time: they extend a session or join two, whose rows are then
    replaced.  Only sessions near the batch's times are read."""
    from rillet.plans.access import parse_access_lines, valid_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        rows = valid_rows(parse_access_lines(batch)).select("seq", "domain", "time", "traffic").persist()
        try:
            low, high = rows.agg(F.min("time"), F.max("time")).first()
            if low is None:
                return
            both = rows.select(F.lit("domain").alias("kind"), "domain", "seq", "traffic").unionByName(
                rows.select(F.lit("log").alias("kind"), F.lit(None).cast("string").alias("domain"), "seq", "traffic"))
            groups = count_groups(both, size, tables.open_groups.current(before_batch=batch_id)).persist()
            full = F.col("rows") == size
            tables.groups.write(groups.where(full), batch_id)
            last = latest_per_key(groups, ["kind", "domain"], ["group_no"])
            tables.open_groups.write(last.select(
                "kind", "domain", (F.col("group_no") + full.cast("int")).alias("group_no"), "first_seq", "last_seq", "traffic",
                F.when(full, 0).otherwise(F.col("rows")).alias("rows")), batch_id)
            groups.unpersist()

            tagged = sessions(rows, "time", gap_ms, ["time", "seq"], bucket=F.floor(F.col("time") / 3_600_000))
            new = tagged.groupBy("session_start_ms").agg(
                F.max("time").alias("last_ms"), F.sum("traffic").alias("traffic"), F.count("*").alias("rows")).withColumn("old", F.lit(False))
            before = tables.sessions.current(before_batch=batch_id)
            if before is None:
                tables.sessions.write(new.drop("old"), batch_id)
                return
            near = before.where((F.col("last_ms") >= low - gap_ms) & (F.col("session_start_ms") <= high + gap_ms)).withColumn("old", F.lit(True))
            joined = joined_sessions(new.unionByName(near), gap_ms).withColumn(DELETED_COLUMN, F.lit(False))
            gone = near.drop("old").join(joined.select("session_start_ms"), "session_start_ms", "left_anti").withColumn(DELETED_COLUMN, F.lit(True))
            tables.sessions.write(joined.unionByName(gone), batch_id, deleted=F.col(DELETED_COLUMN))
        finally:
            rows.unpersist()

    writer = lines.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


# ---------------------------------------------------------------- event time with a side output

def window_sums_stream_job(
    rows: DataFrame, sums: KeyedTable, late: KeyedTable, state: KeyedTable, checkpoint: str,
    window_ms: int = 5_000, delay_ms: int = 0, grace_ms: int = 0, **trigger
) -> StreamingQuery:
    """Per-domain event-time window sums of valid access rows on a stream,
    with late rows written to a side output.

    The greatest time of all earlier batches is carried in ``state`` under
    the batch id; inside a batch the running maximum follows ``seq``.  A row
    is late when ``window_end + delay + grace <= max_before``; other rows add
    to their window's totals (read as of the previous batch), so a window
    that fired is updated by rows within the grace period."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        prev = state.current(before_batch=batch_id)
        row = None if prev is None else prev.where(F.col("name") == F.lit("max_time")).select("value").first()
        carried = None if row is None else row[0]
        tagged = running_aggregates(
            batch, ["seq"], {"_mb": Running(F.col("time"), "max", inclusive=False)}, bucket=F.floor(F.col("seq") / F.lit(1 << 20))
        ).withColumn("_mb", F.greatest(F.col("_mb"), F.lit(carried).cast("bigint")))
        start = F.floor(F.col("time") / F.lit(window_ms)).cast("bigint") * F.lit(window_ms)
        tagged = tagged.withColumn("_ws", start).withColumn(
            "_late", F.coalesce(F.col("_ws") + F.lit(window_ms + delay_ms + grace_ms) <= F.col("_mb"), F.lit(False))
        ).persist()
        try:
            late.write(tagged.where("_late").select(
                "seq", "domain", "time", "traffic", ms_to_timestamp("_ws").alias("window_start"),
                (F.col("_mb") - F.lit(delay_ms + 1)).alias("watermark"),
            ), batch_id)
            inc = tagged.where(~F.col("_late")).groupBy("domain", "_ws").agg(
                F.sum("traffic").alias("_t"), F.count(F.lit(1)).alias("_n"))
            inc = inc.select("domain", ms_to_timestamp("_ws").alias("window_start"),
                             ms_to_timestamp(F.col("_ws") + F.lit(window_ms)).alias("window_end"), "_t", "_n")
            before = sums.current(before_batch=batch_id)
            if before is None:
                totals = inc.select("domain", "window_start", "window_end", F.col("_t").alias("traffic"), F.col("_n").alias("rows"))
            else:
                totals = inc.join(before.drop("window_end"), ["domain", "window_start"], "left").select(
                    "domain", "window_start", "window_end",
                    (F.coalesce(F.col("traffic"), F.lit(0.0)) + F.col("_t")).alias("traffic"),
                    (F.coalesce(F.col("rows"), F.lit(0)) + F.col("_n")).alias("rows"),
                )
            sums.write(totals, batch_id)
            new_max = tagged.agg(F.max("time")).first()[0]
            best = max([v for v in (carried, new_max) if v is not None], default=None)
            state.write(spark.createDataFrame([("max_time", best)], "name string, value bigint"), batch_id)
        finally:
            tagged.unpersist()

    writer = rows.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def _timed(records: DataFrame) -> DataFrame:
    """Records with the clock of their timers: the latest record time so far."""
    return records.withWatermark("timestamp", "0 seconds")


def keyed_timers_stream_job(
    records: DataFrame, table: KeyedTable, checkpoint: str, delay_ms: int = 15_000, **trigger
) -> StreamingQuery:
    """Each live event sets a timer for its user ``delay_ms`` after its record
    time.  A timer fires once a later record has passed it, and lands in
    ``table``, keyed by user and fire time, so one that is set again counts once."""
    from rillet.streaming.state import FireAfter, keyed_process, timer_state

    events = decode_live_events(_timed(records)).where(F.col("userid").isNotNull()).select(
        "userid", F.unix_millis("record_time").alias("time_ms"))
    fired = keyed_process(events, ["userid"], FireAfter(delay_ms), "key string, fire_ms long", "unused int").select(
        F.col("key").alias("userid"), F.timestamp_millis("fire_ms").alias("fire_time"))
    with timer_state(records.sparkSession):
        writer = fired.writeStream.outputMode("update").foreachBatch(upsert_each_batch(table, lambda b, _: b.distinct()))
        return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def unpaid_order_stream_job(
    records: DataFrame, table: KeyedTable, checkpoint: str, wait_ms: int = 86_400_000, **trigger
) -> StreamingQuery:
    """Alerts for orders that are neither paid nor cancelled ``wait_ms`` after
    they were placed, raised once a later record of the topic has passed that
    time.  Waiting orders are part of the checkpoint."""
    from rillet.plans.orders import order_fields
    from rillet.streaming.state import SettledInTime, keyed_process, timer_state

    messages = order_fields(_timed(records), "timestamp").select(
        "id", "user_id", "money", "status", "partition", "offset", F.unix_millis("timestamp").alias("time_ms"))
    alerts = keyed_process(
        messages, ["id"], SettledInTime(wait_ms), "id string, user_id string, money double, placed_ms long, withdrawn boolean",
        "placed_ms long, partition int, offset long, user_id string, money double, settled_ms long, alerted boolean")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "id", "user_id", "money", F.timestamp_millis("placed_ms").alias("placed_at"),
            F.timestamp_millis(F.col("placed_ms") + wait_ms).alias("due_at"), F.col("withdrawn").alias(DELETED_COLUMN))
        table.write(rows, batch_id, deleted=F.col(DELETED_COLUMN))

    with timer_state(records.sparkSession):
        writer = alerts.writeStream.outputMode("update").foreachBatch(write)
        return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))
