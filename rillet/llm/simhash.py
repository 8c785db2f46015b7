"""Near duplicates by SimHash, linked with the help of pivot distances.

A fingerprint has 64 bits; bit ``i`` is set if it is set in more than half of
the hashes of the text's shingles.  Texts whose fingerprints differ in at most
``DISTANCE`` bits are linked, and the links' connected components are the
groups of near duplicates.

Two such fingerprints agree on at least two of six bands of bits, so those that
share a pair of bands meet.  Before they are compared, the distances of each
to a row of fixed pivots are worked out: by the triangle inequality a pair
cannot be close if its distances to any pivot differ by more than
``DISTANCE``.  The pairs that survive are verified on all bits.  No pair is
written out: each meeting passes on the links that join its members to the
smallest of their component.  Equal fingerprints are one from the start, and a
meeting of very many is cut into blocks that meet two at a time.

A null text counts as empty.  Texts without words have the fingerprint zero and
are linked like any other; texts shorter than a shingle are one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rillet.llm.mixing import written
from rillet.session import ship_package
from rillet.sources.tables import read_table

SHINGLE = 4  # words
DISTANCE = 4  # bits
BANDS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit and number of bits
BLOCK = 4096  # fingerprints of one meeting that a task compares with each other or with as many more
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 12, np.uint64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    count, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for first in range(0, total, 1 << 16):  # a bounded number of hashes at a time
        part = range(first, min(total, first + (1 << 16)))
        hashes = [xxh64_intdigest(joined[starts[i]:starts[min(i + shingle, len(words))] - 1], 42) for i in part]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """A row for each row of ``docs``: its columns in the struct ``doc``, and
    the ``fingerprint`` of its text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t.as_py(), shingle) for t in batch.column("doc").field(text_col)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(made, pa.int64())], ["doc", "fingerprint"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("fingerprint", LongType())]))


def meetings(prints: DataFrame) -> DataFrame:
    """``(meeting, near, far, fingerprint)``: the fingerprints that share a pair
    of bands, where at least two do.  ``near`` and ``far`` name the two blocks
    of a large meeting that come together."""
    def band(first: int, length: int) -> Column:
        return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << length) - 1))

    keys = [F.shiftleft(F.lit(k).cast("long"), 32) + F.shiftleft(band(*a), 11) + band(*b)
            for k, (a, b) in enumerate(combinations(BANDS, len(BANDS) - DISTANCE))]
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("meeting"))
    sizes = rows.groupBy("meeting").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    return (rows.join(sizes, "meeting").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select("meeting", F.least("own", "other").alias("near"), F.greatest("own", "other").alias("far"), "fingerprint"))


def smallest_linked(groups: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each of ``prints``, ordered by ``groups``, the place of the first one
    that links within its group lead to."""
    pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    label = np.arange(len(prints))
    at, apart = np.arange(len(prints)), 0
    while True:  # compares each with the next, then with the one after it, and so on
        apart += 1
        at = at[at + apart < len(prints)]
        at = at[groups[at] == groups[at + apart]]
        if not len(at):
            return label
        left = at
        for pivot in pivots.T:
            left = left[np.abs(pivot[left] - pivot[left + apart]) <= DISTANCE]
        left = left[np.bitwise_count(prints[left] ^ prints[left + apart]) <= DISTANCE]
        while len(left := left[label[left] != label[left + apart]]):
            low, high = np.minimum(label[left], label[left + apart]), np.maximum(label[left], label[left + apart])
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]


def links(prints: DataFrame) -> DataFrame:
    """``(a, b)``: links whose connected components are those of all links
    between the distinct ``fingerprint`` values of ``prints``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, np.stack([batch.column(i).to_numpy() for i in range(3)], 1)])
            prints = np.concatenate([prints, batch.column(3).to_numpy().view(np.uint64)])
            new = np.append(0, np.cumsum((keys[1:] != keys[:-1]).any(1)))
            whole = int(np.searchsorted(new, new[-1])) if len(new) else 0  # the last group may go on
            yield linked(new[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield linked(np.zeros(len(prints), np.int64), prints)

    def linked(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        label = smallest_linked(groups, prints)
        own = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(prints[own].view(np.int64)), pa.array(prints[label[own]].view(np.int64))], ["a", "b"])

    met = meetings(prints).repartition("meeting", "near", "far").sortWithinPartitions("meeting", "near", "far")
    return met.mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges (a, b)``.

    In each round every node moves to the one among itself and its neighbours
    that comes first in a random order, new for each round.  Edges move along,
    and those that become loops go.  The nodes left shrink by a constant factor,
    so the number of rounds grows with the logarithm of the longest chain.
    """
    edges = written(edges, "edges")
    names = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.select("a", "b").union(edges.select("b", "a"))
        order = F.struct(F.xxhash64(F.lit(turn), "b"), F.col("b"))
        own = F.struct(F.xxhash64(F.lit(turn), "a"), F.col("a"))
        moves = written(both.groupBy("a").agg(F.min(order).alias("first")).select(
            F.col("a").alias("from"), F.when(own < F.col("first"), F.col("a")).otherwise(F.col("first.b")).alias("to")), "moves")
        names = written(names.join(moves, F.col("component") == F.col("from"), "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "names")
        moved = edges.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        moved = moved.join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        edges = written(moved.where("a != b").distinct(), "edges")
    return names


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """A row for each row of ``docs``: its ``id``, the ``mark`` of its text, its
    ``fingerprint`` and the ``first`` row of its group: a struct of the same
    ``id`` and ``mark``.  The smallest id comes first, null last."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    made = fingerprints(texts, "text", shingle).select("doc.id", "doc.mark", "fingerprint")
    prints = written(made, "fingerprints")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    linked = components(links(distinct)).join(distinct, F.col("node") == F.col("fingerprint"))
    groups = linked.groupBy("component").agg(F.min("first").alias("joint"))
    joint = linked.select("node", "component").join(groups, "component").select("node", "joint")
    firsts = distinct.join(joint, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("joint", "first").alias("first"))
    return prints.join(written(firsts, "groups"), F.col("fingerprint") == F.col("print")).drop("print")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` that come first in their group.  Rows that repeat
    both id and text stay or go together."""
    found = near_duplicates(docs, id_col, text_col, shingle)
    gone = written(found.where(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("mark") == F.col("first.mark"))))
                   .select(F.col("id").alias("gone"), F.col("mark").alias("gone_mark")), "near-duplicates")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = F.col(f"doc.`{id_col}`").eqNullSafe(F.col("gone")) & (F.xxhash64(f"doc.`{text_col}`") == F.col("gone_mark"))
    return rows.join(gone, same, "left_anti").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each stored document and the smallest id
    among the documents that links lead to."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("first.id").alias("component_id"))
