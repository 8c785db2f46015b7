"""Keyed state on streams: per-key folds with ``applyInPandasWithState``, and
user functions with timers with ``transformWithState``.

The bounded jobs compute these results with bucketed running aggregates; on
a stream the same answers need state that survives micro-batches.  Each key's
rows of a batch arrive as Arrow chunks; they are gathered and sorted by the
arrival order, folded with the key's state (vectorized with numpy), and the
new state is stored in the checkpointed state store.  A key's rows of one
micro-batch are held together, so the source's batch size bounds the work of
one key (``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger``).
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import contextmanager
from itertools import batched
from typing import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

SHARDS = 16_384  # of keys with timers; part of what a checkpoint holds
ROWS_AT_A_TIME = 10_000
Fold = Callable[[tuple, tuple | None, pd.DataFrame], tuple[tuple, pd.DataFrame]]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,  # state with timers needs it
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no disk set aside for each small store
}


def keyed_fold(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    output_schema: StructType | str,
    state_schema: StructType | str,
) -> DataFrame:
    """Apply ``fold(key, state, rows_sorted) -> (new_state, output_rows)`` per
    key and micro-batch; the output is append-only."""
    order = list(order_by)

    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="mergesort", ignore_index=True)
        new_state, out = fold(key, state.get if state.exists else None, rows)
        state.update(new_state)
        yield out

    return stream.groupBy(*keys).applyInPandasWithState(
        run, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def ttl_count_fold(ttl_ms: int) -> Fold:
    """Running count that restarts when the previous row of the key is at
    least ``ttl_ms`` older.  State: (last time ms, count)."""

    def fold(key, state, rows):
        t = rows["_t"].to_numpy(dtype=np.int64)
        n = len(t)
        prev = np.empty(n, dtype=np.float64)
        prev[1:] = t[:-1]
        prev[0] = np.nan if state is None else state[0]
        start = np.isnan(prev) | ((t - np.nan_to_num(prev, nan=0.0)) >= ttl_ms)
        idx = np.arange(n)
        last_start = np.maximum.accumulate(np.where(start, idx, -1))
        carried = 0 if state is None else state[1]
        count = np.where(last_start >= 0, idx - last_start + 1, carried + idx + 1)
        out = pd.DataFrame({
            "partition": rows["partition"], "offset": rows["offset"], "userid": key[0], "count": count.astype(np.int64),
        })
        return (int(t[-1]), int(count[-1])), out

    return fold


def concat_fold(key, state, rows):
    """List state of lower-cased types; emits the key's whole concatenation."""
    piece = "".join(rows["type"].str.lower().tolist())
    text = (state[0] if state else "") + piece
    n = (state[1] if state else 0) + len(rows)
    return (text, n), pd.DataFrame({"userid": [key[0]], "concat": [text], "rows": [n]})


def every_n_mean_fold(n: int) -> Fold:
    """Mean of every ``n`` consecutive values of a key, then the state is
    cleared.  State: (groups done, partial sum, partial count)."""

    def fold(key, state, rows):
        done, psum, pcount = state if state else (0, 0.0, 0)
        vals = rows["traffic"].to_numpy(dtype=np.float64)
        pos = pcount + np.arange(len(vals))          # position inside the open groups
        group = pos // n                             # 0 = the group left open by the state
        sums = np.bincount(group, weights=vals, minlength=int(group[-1]) + 1 if len(vals) else 1)
        sums[0] += psum
        counts = np.bincount(group, minlength=len(sums))
        counts[0] += pcount
        full = counts == n
        out = pd.DataFrame({
            "domain": [key[0]] * int(full.sum()),
            "group_no": (done + 1 + np.flatnonzero(full)).astype(np.int64),
            "avg_traffic": sums[full] / n,
        })
        open_groups = np.flatnonzero(~full)
        if len(open_groups):
            g = open_groups[-1]
            return (done + int(full.sum()), float(sums[g]), int(counts[g])), out
        return (done + int(full.sum()), 0.0, 0), out

    return fold


# ---------------------------------------------------------------- timers

@contextmanager
def timer_state(spark: SparkSession):
    """A query started within keeps its state in a store that holds timers."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class KeyedProcess:
    """A user function over the rows of one key, with a state and timers.

    Keys are many and most have few rows, so rows are plain ``Row`` objects:
    a data frame for each key would take longer than the function itself."""

    def on_rows(self, key: tuple, rows: list[Row], state: tuple | None) -> tuple[tuple | None, Iterable[int], Iterable[Row]]:
        """Takes in some rows of the key, in no set order: returns the new
        state, the times in ms at which to call ``on_timer``, and rows to emit."""
        raise NotImplementedError

    def on_timer(self, key: tuple, time_ms: int, state: tuple | None) -> tuple[tuple | None, Iterable[Row]]:
        """Called once the clock has passed a timer: returns the new state and
        rows to emit."""
        raise NotImplementedError


class _Processor(StatefulProcessor):
    """Runs a process over the keys of one shard, which share an entry of the
    store: the states and open timers of all, and the timer that is set for the
    earliest of these."""

    def __init__(self, process: KeyedProcess, keys: Sequence[str], schema: str):
        self.process, self.keys, self.schema = process, keys, schema

    def init(self, handle) -> None:
        self.handle = handle
        self.shard = handle.getValueState("shard", self.schema)

    def _load(self) -> tuple[int | None, dict[tuple, list]]:
        set_ms, entries = self.shard.get() or (None, [])
        return set_ms, {tuple(key): [None if state is None else tuple(state), set(timers)] for key, state, timers in entries}

    def _store(self, set_ms: int | None, entries: dict[tuple, list]) -> None:
        earliest = min((min(timers) for _, timers in entries.values() if timers), default=None)
        if earliest is not None and (set_ms is None or earliest < set_ms):
            self.handle.registerTimer(earliest)
            set_ms = earliest
        kept = [(key, state, sorted(timers)) for key, (state, timers) in entries.items() if state is not None or timers]
        if kept:
            self.shard.update((set_ms, kept))
        else:
            self.shard.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        set_ms, entries = self._load()
        for chunk in batched(rows, ROWS_AT_A_TIME):
            by_key = defaultdict(list)
            for row in chunk:
                by_key[tuple(row[k] for k in self.keys)].append(row)
            for own, own_rows in by_key.items():
                entry = entries.setdefault(own, [None, set()])
                entry[0], timers, out = self.process.on_rows(own, own_rows, entry[0])
                entry[1].update(timers)
                yield from out
        self._store(set_ms, entries)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        clock = timerValues.getCurrentWatermarkInMs()
        _, entries = self._load()
        for own, entry in entries.items():
            for time_ms in sorted(t for t in entry[1] if t < clock):
                entry[1].remove(time_ms)
                entry[0], out = self.process.on_timer(own, time_ms, entry[0])
                yield from out
        self._store(None, entries)

    def close(self) -> None:
        pass


def keyed_process(stream: DataFrame, keys: Sequence[str], process: KeyedProcess, output_schema: StructType | str,
                  state_schema: str) -> DataFrame:
    """Runs ``process`` over each key of ``stream``.

    The clock is the stream's watermark: set it on the records as they arrive,
    before any are filtered out.  The columns of ``stream`` must not include the
    watermarked one itself, or late rows are dropped; a timer that they set in
    the past fires at once.  State and timers survive a restart.  Start the
    query within ``timer_state``.

    Each access to the store takes longer than most keys' own work, so keys are
    dealt into ``SHARDS`` groups that are read and written together."""
    key_type = stream.select(*keys).schema.simpleString()
    schema = f"set_ms long, entries array<struct<key: {key_type}, state: struct<{state_schema}>, timers: array<long>>>"
    return stream.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(SHARDS))).groupBy("shard").transformWithState(
        _Processor(process, keys, schema), output_schema, outputMode="Update", timeMode="EventTime")


class FireAfter(KeyedProcess):
    """Sets a timer ``delay_ms`` after the time ``time_ms`` of each row, and emits
    the key and the time of each timer that fires."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def on_rows(self, key, rows, state):
        return None, {row.time_ms + self.delay_ms for row in rows}, ()

    def on_timer(self, key, time_ms, state):
        return None, [Row(key=key[0], fire_ms=time_ms)]


class SettledInTime(KeyedProcess):
    """Waits for an order to be settled.  The first message with status 0
    starts the wait; if none with status 1 or 2 came until ``wait_ms`` later, the
    timer raises an alert.  A message that comes after the timer but is older
    can take the alert back or move it: the key's row is then emitted anew.

    State: what started the wait (time, partition, offset, user, money), the
    time of the first settling message, and whether an alert stands."""

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def _in_time(self, first: tuple, settled: int | None) -> bool:
        return settled is not None and settled <= first[0] + self.wait_ms

    def on_rows(self, key, rows, state):
        *before, settled, alerted = state or (None,) * 6 + (False,)
        first = before = tuple(before)
        for row in rows:
            if row.status == 0:
                wait = (row.time_ms, row.partition, row.offset, row.user_id, row.money)
                if first[0] is None or wait[:3] < first[:3]:
                    first = wait
            elif row.status in (1, 2) and (settled is None or row.time_ms < settled):
                settled = row.time_ms
        waits = first[0] is not None and not self._in_time(first, settled)
        timers = [first[0] + self.wait_ms] if waits and first[0] != before[0] else []
        out = [self._row(key, first, not waits)] if alerted and (not waits or first != before) else []
        return (*first, settled, alerted and waits), timers, out

    def on_timer(self, key, time_ms, state):
        first, settled = state[:5], state[5]
        if time_ms != first[0] + self.wait_ms or self._in_time(first, settled):
            return state, ()  # the wait began earlier, or ended in time
        return (*first, settled, True), [self._row(key, first, False)]

    def _row(self, key, first, withdrawn):
        return Row(id=key[0], user_id=first[3], money=first[4], placed_ms=first[0], withdrawn=withdrawn)
