"""Removing passages that repeat across a corpus.

A window is ``WINDOW`` words in a row.  A word goes if any window that covers
it also starts earlier: in a document with a smaller id, or further up in its
own.

Every document is cut into reference blocks of ``BLOCK`` words, none
overlapping, so that each window holds a whole one.  These are the anchors:
all runs of ``BLOCK`` words, at every place of every document, are looked up
among them.  Around the hits, where alone a window can repeat, the windows
themselves are compared, which extends each hit to the whole exact repeat.

Both look-ups deal hashes out to buckets, packed by the thousand.  A chunk of
documents first settles what repeats within itself and sends on one place for
each hash, so a passage that very many documents share stays small.  Buckets
answer a chunk, not each of its documents, and the answers meet again by chunk.
Blocks are compared by 32 bits within a bucket, where a false hit costs only
time; windows by 64 bits.

Words are runs of anything but ASCII white space.  A null text has none.  Null
ids come last, and rows that repeat both id and text are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import ship_package
from rillet.sources.tables import read_table

WINDOW = 20
BLOCK = 10  # at most (WINDOW + 1) // 2, or a window might hold no whole block
CHUNK = 1_000_000  # words that a task handles at a time
BUCKETS = 64  # that the hashes are dealt to, or more if these would hold over
BUCKET = 8_000_000  # words each
NO_ID = (1 << 63) - 1
PACKED = "chunk long, bucket int, at binary, keys binary, flags binary, ids binary, places binary, marks binary, lengths binary"
ANSWERS = "chunk long, at binary, ids binary, marks binary, lengths binary"
PLACES = "id long, mark long, places binary"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


class Chunk:
    """Some documents with the hashes of all their words in a row."""

    def __init__(self, docs: list[tuple]):
        from xxhash import xxh64_intdigest

        words = [np.array([xxh64_intdigest(w) for w in words_of(text)], np.uint64) for _, _, text, *_ in docs]
        self.ids = np.array([d[0] for d in docs], np.int64)
        self.marks = np.array([d[1] for d in docs], np.int64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = np.concatenate(words)
        self.doc = np.repeat(np.arange(len(docs)), self.lengths)
        self.place = np.arange(len(self.words)) - np.repeat(self.starts, self.lengths)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The places with ``length`` words to the end of their document, and
        the hashes of these words."""
        at = np.flatnonzero(self.place + length <= np.repeat(self.lengths, self.lengths))
        total = np.zeros(max(0, len(self.words) - length + 1), np.uint64)
        for j in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + self.words[j:j + len(total)]
        total ^= total >> np.uint64(31)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        return at, (total ^ (total >> np.uint64(29)))[at]


def planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all ``numbers``, then their second ones, and so on:
    the higher ones hardly change, so that they take little room once compressed."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows in lists of about ``CHUNK`` words."""
    docs, size = [], 0
    for batch in batches:
        for row in zip(*(column for column in batch.columns), strict=True):
            docs.append(tuple(x.as_py() for x in row))
            size += len(docs[-1][2] or "")
            if size > CHUNK * 6:
                yield docs
                docs, size = [], 0
    if docs:
        yield docs


def rows_batch(rows: list[list], names: str) -> pa.RecordBatch:
    fields = [f.split() for f in names.split(", ")]
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types[t]) for i, (_, t) in enumerate(fields)], [n for n, _ in fields])


def by_key(keys: np.ndarray, *then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by key, then by the others; and where each key starts in it."""
    order = np.lexsort((*then[::-1], keys)) if then else np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.append(np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]))


def xxh64_of(*arrays: np.ndarray) -> int:
    """A signed hash of the arrays' bytes."""
    from xxhash import xxh64_intdigest

    return int(np.uint64(xxh64_intdigest(b"".join(a.tobytes() for a in arrays))).astype(np.int64))


def look_up(rows: DataFrame, words: int, wide: bool, runs: Callable[[Chunk, list[tuple]], tuple]) -> DataFrame:
    """``(id, mark, places)``: the places whose hash repeats.

    ``runs`` gives a chunk's places, hashes and flags.  With ``wide`` hashes a
    place counts if an earlier one has its hash; otherwise if any other one has
    it and one of them is flagged.  ``words`` is about how many there are.
    """
    buckets = max(BUCKETS, 1 + words // BUCKET)

    def repeats(keys, ids, places, flags):
        order, starts = by_key(keys, ids, places) if wide else by_key(keys)
        if wide:
            first = np.repeat(starts, np.diff(np.append(starts, len(keys))))
            found = (ids[order] != ids[order][first]) | (places[order] != places[order][first])
        else:
            size = np.diff(np.append(starts, len(keys)))
            some = np.logical_or.reduceat(flags[order], starts) if len(starts) else np.zeros(0, bool)
            found = np.repeat((size > 1) & some, size)
        result = np.zeros(len(keys), bool)
        result[order] = found
        heads = np.zeros(len(keys), bool)
        heads[order[~found] if wide else order[starts]] = True  # several rows may hold the first place
        return result, heads, order, starts

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in chunks(batches):
            chunk = Chunk(docs)
            at, keys, flags = runs(chunk, docs)
            found, heads, order, starts = repeats(keys, chunk.ids[chunk.doc[at]], chunk.place[at], np.ones(len(at), bool))
            if len(starts):  # the first place of a hash speaks for all of them
                flags[order[starts]] = np.logical_or.reduceat(flags[order], starts)
            name = xxh64_of(chunk.ids, chunk.marks)
            made = [[name, name % buckets, planes(at[found].astype(np.uint32)), b"", b"", chunk.ids.tobytes(), b"",
                     chunk.marks.tobytes(), chunk.lengths.tobytes()]]
            at, keys, flags = at[heads], keys[heads], flags[heads]
            bucket = (keys >> np.uint64(40)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(ends)):
                part = order[ends[b]:ends[b + 1]]
                own = at[part]
                made.append([name, int(b), planes(own.astype(np.uint32)),
                             keys[part].tobytes() if wide else keys[part].astype(np.uint32).tobytes(), np.packbits(flags[part]).tobytes(),
                             planes(chunk.ids[chunk.doc[own]]) if wide else b"", planes(chunk.place[own].astype(np.uint32)) if wide else b"",
                             b"", b""])
            yield rows_batch(made, PACKED)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: list[dict] = []
        for batch in batches:
            for start in range(0, len(batch), 64):
                for row in batch.slice(start, 64).to_pylist():
                    if not row["keys"]:  # settled within its chunk
                        yield rows_batch([[row["chunk"], row["at"], row["ids"], row["marks"], row["lengths"]]], ANSWERS)
                        continue
                    if blobs and blobs[0]["bucket"] != row["bucket"]:
                        yield settle(blobs)
                        blobs = []
                    blobs.append(row)
        if blobs:
            yield settle(blobs)

    def settle(blobs: list[dict]) -> pa.RecordBatch:
        kind = np.uint64 if wide else np.uint32
        keys = [np.frombuffer(b["keys"], kind) for b in blobs]
        flags = np.concatenate([np.unpackbits(np.frombuffer(b["flags"], np.uint8), count=len(k)).astype(bool) for b, k in zip(blobs, keys, strict=True)])
        ids = np.concatenate([from_planes(b["ids"], np.int64) for b in blobs]) if wide else None
        places = np.concatenate([from_planes(b["places"], np.uint32) for b in blobs]) if wide else None
        found = np.split(repeats(np.concatenate(keys), ids, places, flags)[0], np.cumsum([len(k) for k in keys])[:-1])
        return rows_batch([[b["chunk"], planes(from_planes(b["at"], np.uint32)[own]), b"", b"", b""]
                           for b, own in zip(blobs, found, strict=True) if own.any()], ANSWERS)

    def gather(answers: pa.Table) -> pa.Table:
        rows = answers.to_pylist()
        ids, marks, lengths = next([np.frombuffer(r[c], np.int64) for c in ("ids", "marks", "lengths")] for r in rows if r["ids"])
        at = np.unique(np.concatenate([from_planes(r["at"], np.uint32) for r in rows])).astype(np.int64)
        ends = np.cumsum(lengths)
        doc = np.searchsorted(ends, at, side="right")
        places = np.split((at - (ends - lengths)[doc]).astype(np.uint32), np.searchsorted(at, ends[:-1]))
        return pa.Table.from_batches([rows_batch([[int(i), int(m), p.tobytes()] for i, m, p in zip(ids, marks, places, strict=True) if len(p)], PLACES)])

    # A task that runs again must cut the same chunks, hence the order.
    packed = rows.sortWithinPartitions("id", "mark").mapInArrow(deal, PACKED)
    tasks = min(buckets, 1 + words // CHUNK)
    met = packed.repartitionById(tasks, F.col("bucket") % tasks).sortWithinPartitions("bucket").mapInArrow(meet, ANSWERS)
    return met.groupBy("chunk").applyInArrow(gather, PLACES).groupBy("id", "mark").agg(F.collect_list("places").alias("places"))


def places_of(found: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(found or []), np.uint32)


def kept_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for each row of ``docs``: the words of
    ``kept`` are joined by single spaces."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    size = (docs.agg(F.sum(F.char_length(text_col))).first()[0] or 0) // 6

    def blocks(chunk: Chunk, docs: list[tuple]) -> tuple:
        at, keys = chunk.runs(BLOCK)
        return at, keys, chunk.place[at] % BLOCK == 0

    def windows(chunk: Chunk, docs: list[tuple]) -> tuple:
        at, keys = chunk.runs(WINDOW)
        hits = np.zeros(len(chunk.words) + 1, np.int64)
        for start, doc in zip(chunk.starts, docs, strict=True):
            hits[start + places_of(doc[3]) + 1] = 1
        hits = np.cumsum(hits)
        near = hits[at + WINDOW - BLOCK + 1] > hits[at]  # a hit's block lies within the window
        return at[near], keys[near], np.ones(near.sum(), bool)

    def joined(found: DataFrame) -> DataFrame:
        return rows.join(found.select(F.col("id").alias("own"), F.col("mark").alias("own_mark"), "places"),
                         (F.col("id") == F.col("own")) & (F.col("mark") == F.col("own_mark")), "left").select("id", "mark", "text", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                made = []
                for row in batch.slice(start, 256).to_pylist():
                    words = words_of(row["text"])
                    edges = np.zeros(len(words) + 1, np.int64)
                    places = places_of(row["places"])
                    np.add.at(edges, places, 1)
                    np.add.at(edges, places + WINDOW, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    kept = b" ".join([w for w, s in zip(words, stays.tolist(), strict=True) if s])
                    made.append([None if row["id"] == NO_ID else row["id"], len(words), int((~stays).sum()), kept.decode("utf-8", "replace")])
                yield rows_batch(made, "id long, n_words long, n_removed long, kept string")

    hits = look_up(rows, size, False, blocks)
    repeated = look_up(joined(hits), size, True, windows)
    return joined(repeated).mapInArrow(cut, "id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored document: its number of words, how many of them repeat
    an earlier passage, and a digest of the words that stay."""
    return kept_words(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
