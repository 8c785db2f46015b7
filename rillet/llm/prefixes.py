"""The prefix trie of conversations: which of them begin alike, and what
storing each shared beginning once would save.

A node is a distinct sequence of first turns; its members are the
conversations that begin with it.  Conversations are put in order of their
turns and cut into shards of like size, so that those that begin alike lie
together, and copies of one conversation can lie in several shards.  Each shard
numbers its distinct turns and packs its part of the trie into a double array:
from state ``s``, turn ``t`` leads to slot ``base[s] + t``, if ``check`` names
``s`` there.  Only the beginnings of a shard's first and last conversation can
go on in other shards.  These upper nodes pass on what they hold in each shard,
and are merged over all shards.

Null roles and texts count as empty.  Turns are ordered by number, null first,
then by role and text; repeated turns each count.  A conversation without turns
is a member of the root.  One without an id is left out.  Conversation rows
that repeat an id are members each.  Without conversations there is no root.
One conversation's marks, 16 bytes a turn, have to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.mixing import written
from rillet.session import ship_package

TURNS = 1 << 19  # of one shard, about
TRIES = 64  # places that are looked at for the children of a node before they go to the end
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
PART = f"{NODE}, parent binary, key binary, chain long, size long, ends string, first_end long"


def gather(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, turns)``: one row per conversation with its turns in order,
    from a table with a row for each turn."""
    turn = F.struct(F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"),
                    F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return turns.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class DoubleArray:
    """A trie whose nodes are slots of two arrays; slot 0 is the root."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.free = self.end = 1  # no slot before the first is free, all from the second on are

    def reserve(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Gives each of the distinct pairs of a parent without children yet
        and a turn a slot.  Pairs with one parent lie together."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            self._place(parents[start], turns[start:start + size])
        single = starts[sizes == 1]  # each takes the next free slot
        self.reserve(self.end + len(single))
        slots = self.free + np.flatnonzero(self.check[self.free:self.end + len(single)] < 0)[:len(single)]
        self._take(slots, parents[single])
        self.base[parents[single]] = slots - turns[single]

    def _place(self, parent: int, turns: np.ndarray) -> None:
        low, high = int(turns.min()), int(turns.max())
        self.reserve(self.end + TRIES + high - low + 1)
        for slot in self.free + np.flatnonzero(self.check[self.free:self.free + TRIES] < 0):
            if (self.check[slot - low + turns] < 0).all():
                break
        else:
            slot = self.end
        self.base[parent] = slot - low
        self._take(slot - low + turns, parent)

    def _take(self, slots: np.ndarray, parents: np.ndarray | int) -> None:
        self.check[slots] = parents
        self.end = max(self.end, int(slots.max(initial=0)) + 1)
        while self.free < self.end and self.check[self.free] >= 0:
            self.free += 1

    def walk(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The states that the turns lead to, -1 where there is none."""
        slots = self.base[states] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == states), slots, -1)


class Shard:
    """The part of the trie that conversations in order of their turns span."""

    def __init__(self, ids: np.ndarray, marks: pa.Array, sizes: np.ndarray, ends: np.ndarray):
        """``ends`` tells where the turns of each conversation end in ``marks``
        and in ``sizes``, the bytes of the turns' texts."""
        self.ids, self.marks = ids, marks
        self.starts, self.lengths = np.append(0, ends[:-1]), np.diff(np.append(0, ends))
        turns = marks.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.trie = DoubleArray()
        state = np.zeros(len(ids), np.int64)
        active, self.levels = np.arange(len(ids)), [np.zeros(1, np.int64)]
        while len(active := active[self.lengths[active] >= len(self.levels)]):
            own = state[active], turns[self.starts[active] + len(self.levels) - 1]
            new = np.append(True, (own[0][1:] != own[0][:-1]) | (own[1][1:] != own[1][:-1]))
            self.trie.add(own[0][new], own[1][new])
            state[active] = self.trie.walk(*own)
            self.levels.append(state[active[new]])
        self.last = state  # where each conversation ends

        slots = max(int(level.max()) for level in self.levels) + 1
        self.members, self.smallest = np.zeros(slots, np.int64), np.full(slots, np.iinfo(np.int64).max)
        self.size, self.depth = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
        at, active = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for depth in range(len(self.levels)):
            if depth:
                active = active[self.lengths[active] >= depth]
                turn = self.starts[active] + depth - 1
                at[active] = self.trie.walk(at[active], turns[turn])
                self.size[at[active]], self.depth[at[active]] = sizes[turn], depth
            np.add.at(self.members, at[active], 1)
            np.minimum.at(self.smallest, at[active], ids[active])

    def path(self, conversation: int) -> Iterator[tuple[int, bytes]]:
        """The slots that a conversation leads through, each with a digest of
        the turns up to it."""
        slot, key = 0, b""
        yield slot, key
        first = self.starts[conversation]
        slots = [int(self.last[conversation])]
        while slots[-1]:
            slots.append(int(self.trie.check[slots[-1]]))
        for slot, mark in zip(slots[-2::-1], self.marks[first:first + self.lengths[conversation]].to_pylist(), strict=True):
            key = hashlib.sha256(key + mark).digest()[:16]
            yield slot, key

    def nodes(self, number: int) -> pa.RecordBatch:
        """A row for each node, in the columns of ``PART``.  Nodes that other
        shards may have too, those on the way to the first and to the last
        conversation, have a ``key`` and come once for each of the two chains
        that they are part of, the second time without content."""
        chains = [list(self.path(c)) for c in sorted({0, len(self.ids) - 1})]
        keys = dict(pair for chain in chains for pair in chain)
        upper = np.zeros(len(self.members), bool)
        upper[list(keys)] = True

        parent = self.trie.check[:len(self.members)]
        children = np.zeros(len(self.members), np.int64)
        for level in self.levels[1:]:
            np.add.at(children, parent[level[~upper[level]]], 1)
        leaves = ((children == 0) & ~upper).astype(np.int64)
        saved = np.where(upper, 0, (self.members - 1) * self.size)
        for level in self.levels[:0:-1]:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])

        order = np.lexsort((self.ids, self.last))
        cuts = np.flatnonzero(np.diff(self.last[order])) + 1
        ended = {int(self.last[g[0]]): self.ids[g].tolist() for g in np.split(order, cuts)}

        def row(slot: int, chain: int | None = None) -> tuple:
            ends, above = ",".join(map(str, ended.get(slot, []))), int(parent[slot])
            return (self.smallest[slot], self.depth[slot], None if upper[above] else self.smallest[above], self.members[slot],
                    children[slot], leaves[slot], saved[slot], hashlib.sha256(ends.encode()).hexdigest() if chain is None else None,
                    keys[above] if upper[above] and slot else None, keys.get(slot), chain, self.size[slot],
                    ends if chain is not None else None, ended[slot][0] if slot in ended else None)

        rows = [row(slot) for level in self.levels for slot in level[~upper[level]].tolist()]
        told: set[int] = set()
        for i, chain in enumerate(chains):
            for depth, (slot, key) in enumerate(chain):
                again = (None, depth, None, 0, 0, 0, 0, None, None, key, 2 * number + i, None, None, None)
                rows.append(again if slot in told else row(slot, 2 * number + i))
            told |= {slot for slot, _ in chain}
        types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
        names = [column.split()[0] for column in PART.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, whose conversations come in order."""
    table = pa.Table.from_batches(own) if (own := [b for b in batches if len(b)]) else None
    if table is not None:
        marks, sizes = (table.column(c).combine_chunks() for c in ("marks", "sizes"))
        yield Shard(table.column("conv_id").to_numpy(), marks.flatten(), sizes.flatten().to_numpy(),
                    np.cumsum(marks.value_lengths().to_numpy())).nodes(TaskContext.get().partitionId())


def ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, ends_sha256)`` from lists of ids that come in order of key and
    id: a node's lists are joined while they pass."""
    key = digest = None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own != key:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = own, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def merge_upper(parts: DataFrame) -> DataFrame:
    """One row per upper node, in the columns of ``NODE`` and its ``key``."""
    rows = parts.where("key is not null")
    merged = written(rows.groupBy("key").agg(
        F.first("depth").alias("depth"), F.max("size").alias("size"), F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"),
        F.min("chain").alias("owner"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "upper-nodes")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("upper_children"))
    counted = written(merged.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("upper_children", F.lit(0))),
                      "upper-nodes")

    # What an upper node itself adds counts for all nodes above it.  It is summed along one of the chains that lead to it.
    upwards = Window.partitionBy("chain").orderBy(F.desc("depth"))
    owned = F.col("chain") == F.col("owner")
    sums = rows.select("key", "chain").join(counted, "key").select(
        "key", F.sum(F.when(owned & (F.col("n_children") == 0), 1).otherwise(0)).over(upwards).alias("leaf"),
        F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).over(upwards).alias("own")
    ).groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))

    ends = rows.where("ends != ''").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end").mapInArrow(
        ends_digests, "key binary, ends_sha256 string")
    above = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return written(counted.join(sums, "key").join(ends, "key", "left").join(above, "parent", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "upper-nodes")


def prefix_trie(conversations: DataFrame, turns_in_shard: int = TURNS) -> DataFrame:
    """A row for each node of the trie of ``conversations (conv_id, turns)``,
    whose turns are structs of ``role`` and ``text``.

    A node is named by its smallest member ``conv_id`` and its ``depth``, its
    parent by the latter's smallest member.  It has ``n_convs`` members,
    ``n_children`` children and, from it down, ``n_leaves`` nodes without any.
    ``saved_tokens`` is the size in bytes of all but one copy of the turns from
    it down; ``ends_sha256`` is the digest of the ids, comma-joined, of the
    conversations that end with it.
    """
    spark = conversations.sparkSession
    ship_package(spark)

    def mark(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.substring(F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)), 1, 16)

    marked = written(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform("turns", mark).alias("marks"),
        F.transform("turns", lambda t: F.octet_length(F.coalesce(t["text"], F.lit(""))).cast("long")).alias("sizes")), "conversation-marks")
    turns = marked.agg(F.sum(F.size("marks") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, turns // turns_in_shard)
    parts = written(marked.repartitionByRange(shards, "marks", "conv_id").sortWithinPartitions("marks", "conv_id")
                    .mapInArrow(shard_nodes, PART), "trie-parts")
    upper = merge_upper(parts)
    names = [column.split()[0] for column in NODE.split(", ")]
    above = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    lower = parts.where("key is null").join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    return lower.select(names).union(upper.select(names))
