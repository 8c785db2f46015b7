"""Change-data-capture records: decoding, envelopes and replay.

A change record's value carries ``before`` and ``after`` row images, ``op``
(r snapshot read, c insert, u update, d delete), ``ts_ms`` and ``source``.
The topic is ``<server>.<database>.<table>``.  After a delete a tombstone
(NULL value) follows; tombstones carry no change and are skipped.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.json import field, json_text, strict_string_field, string_field, with_json_object
from rillet.operators.keyed import apply_changes, latest_per_key
from rillet.sources.tables import record_text, topic_records

OP_NAMES = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}
FLAT_TYPES = {"r": "read", "c": "insert", "u": "update", "d": "delete"}


def _map_op(op: Column, names: dict[str, str]) -> Column:
    expr = None
    for code, name in names.items():
        expr = (F.when(op == F.lit(code), F.lit(name)) if expr is None else expr.when(op == F.lit(code), F.lit(name)))
    return expr


def decode_changes(records: DataFrame) -> DataFrame:
    """Records -> ``topic, partition, offset, record_time, db, table, op,
    before, after (variants), change_ms, snapshot, key``.

    ``key`` is the id of the after image, or of the before image for a
    delete, as text."""
    parts = F.split(F.col("topic"), r"\.", -1)
    base = with_json_object(records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        F.try_element_at(parts, F.lit(2)).alias("db"),
        F.try_element_at(parts, F.lit(3)).alias("table"),
        "value",
    ), record_text("value")).where(F.col("_v").isNotNull())
    op = strict_string_field("_v", "op")
    before = field("_v", "before")
    after = field("_v", "after")
    source = field("_v", "source")
    key = F.when(op == F.lit("d"), string_field(before, "id")).otherwise(string_field(after, "id"))
    return base.select(
        "topic", "partition", "offset", "record_time", "db", "table",
        op.alias("op"), before.alias("before"), after.alias("after"),
        F.try_variant_get(source, "$.ts_ms", "bigint").alias("change_ms"),
        (op == F.lit("r")).alias("snapshot"),
        key.alias("key"),
    )


def each_once(changes: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each change, ``partition`` and ``offset`` among them,
    without redelivered copies: only these columns are shuffled."""
    return topic_records(changes.select("topic", *columns)).drop("topic")


def envelope(changes: DataFrame) -> DataFrame:
    """Uniform envelope; a missing image is ``'{}'``."""
    return each_once(
        changes, "db", "table", "partition", "offset",
        json_text(F.col("before"), "{}").alias("before"),
        json_text(F.col("after"), "{}").alias("after"),
        _map_op(F.col("op"), OP_NAMES).alias("op"),
    )


def flatten(changes: DataFrame) -> DataFrame:
    """Database, table, lower-case type (create renamed insert) and the after
    image as JSON text (NULL when there is none)."""
    return each_once(
        changes, F.col("db").alias("database"), "table", "partition", "offset",
        _map_op(F.col("op"), FLAT_TYPES).alias("type"),
        json_text(F.col("after")).alias("data"),
    )


def image_columns(image: str | Column, spec: Sequence[tuple[str, str, str]]) -> list[Column]:
    """Typed columns from a row image: ``(output name, image field, type)``."""
    img = F.col(image) if isinstance(image, str) else image
    return [F.try_variant_get(img, "$['" + src + "']", typ).alias(name) for name, src, typ in spec]


def typed_changes(changes: DataFrame, spec: Sequence[tuple[str, str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Each change with the after image's typed columns (NULL for deletes)."""
    return changes.select(
        "partition", "offset", "record_time", "op", "key", *keep,
        *image_columns("after", spec),
    )


def materialize(
    changes: DataFrame, spec: Sequence[tuple[str, str, str]], extra: Sequence[str] = ()
) -> DataFrame:
    """The current table: per key the change with the greatest offset decides
    (partition breaks ties); a delete removes the key.  Replaying the same
    changes, once or in several batches, gives the same table."""
    typed = typed_changes(changes, spec, extra)
    names = [n for n, _, _ in spec]
    return apply_changes(
        typed, ["key"], ["offset", "partition"], F.col("op") == F.lit("d"), [*names, *extra]
    ).drop("key")


def latest_changes(changes: DataFrame, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The latest change per key (deletes kept), with op and record time."""
    typed = typed_changes(changes, spec)
    names = [n for n, _, _ in spec]
    return latest_per_key(typed, ["key"], ["offset", "partition"], ["op", "record_time", *names])


def change_rows(changes: DataFrame, spec: Sequence[tuple[str, str, str]], extra: Sequence[str] = ()) -> DataFrame:
    """The latest change per key among ``changes`` as an upsert row: key,
    typed image columns, ``extra``, offset, partition and ``_delete``.  Used
    per micro-batch to feed a keyed table."""
    typed = typed_changes(changes, spec, extra)
    names = [n for n, _, _ in spec]
    latest = latest_per_key(typed, ["key"], ["offset", "partition"], ["op", "offset", "partition", *names, *extra])
    return latest.withColumn("_delete", F.col("op") == F.lit("d")).drop("op")
