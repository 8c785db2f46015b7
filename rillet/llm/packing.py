"""Packing documents into training sequences of a fixed number of tokens.

A document's ids end with an end mark; only documents longer than a sequence
are cut.  Which pieces share a sequence depends on their lengths alone, so the
plan is made from the number of pieces of each length, a table that is no
longer than a sequence.  Minimum bin slack fills one sequence after another:
the sums that the lengths still at hand can reach are the set bits of one large
integer, the highest of them is the fullest sequence, and the lengths that make
it up, longest first, are taken away.  A combination is used as often as there
are pieces for it.

Each task that encodes texts numbers its pieces of one length.  Counts per task
turn these numbers into places among all pieces of the length, and the plan
says which sequence a place belongs to.  No piece is moved for it.

A null text counts as empty and has only the end mark.  Rows that repeat an id
are packed each.  Texts are cut where no token goes on, so that frequent words
are looked up.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.llm.bpe import tokenizer_file
from rillet.llm.mixing import written
from rillet.sources.tables import read_table

ROOM = 4096  # tokens of a sequence
END = 1  # the id that ends a document
TEXTS_AT_ONCE = 1024
REMEMBERED = 1 << 19  # words that a worker keeps with their ids
LONGEST = 40  # characters of a remembered word
BORDER = "\x1e"  # stands between words that are encoded together


class Run(NamedTuple):
    """Pieces of one length, from place ``first`` among them, that stand
    ``copies`` at a time in sequences from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    copies: int
    sequence: int
    offset: int


def fullest_sequences(counts: dict[int, int], room: int = ROOM) -> list[Run]:
    """The plan for as many pieces of each length as ``counts`` says."""
    lengths = sorted((n for n, many in counts.items() if many), reverse=True)
    left, placed = [counts[n] for n in lengths], [0] * len(lengths)
    mask = (1 << room + 1) - 1
    sums = [1] * (len(lengths) + 1)  # bit s: some pieces from this length down add up to s
    runs, sequence, fewer = [], 0, set(range(len(lengths)))
    while True:
        changed = False
        for i in range(max(fewer, default=-1), -1, -1):
            if not changed and i not in fewer:
                continue
            reach, copies, step = sums[i + 1], min(left[i], room // lengths[i]), 1
            while copies:
                reach |= reach << min(step, copies) * lengths[i] & mask
                copies -= min(step, copies)
                step *= 2
            changed = reach != sums[i]
            sums[i] = reach
        total = rest = sums[0].bit_length() - 1
        if not total:
            return runs
        taken = {}
        for i, length in enumerate(lengths):
            if not rest:
                break
            if length > rest or not left[i]:
                continue
            copies = min(left[i], rest // length)
            while not sums[i + 1] >> rest - copies * length & 1:
                copies -= 1
            if copies:
                taken[i] = copies
                rest -= copies * length
        times, offset = min(left[i] // copies for i, copies in taken.items()), 0
        for i, copies in taken.items():
            runs.append(Run(lengths[i], placed[i], copies, sequence, offset))
            placed[i] += copies * times
            left[i] -= copies * times
            offset += copies * lengths[i]
        fewer = {i for i in taken if left[i] < room // lengths[i]}  # the others can still be used as often
        sequence += times


class Encoder:
    """Encodes texts with a tokenizer that ignores case and white space, and
    keeps letters apart from punctuation."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.border, = self._ids(BORDER)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, many at a time with a mark between them."""
        plain = [word for word in words if BORDER not in word]
        self.known.update((word, self._ids(word).tobytes()) for word in words if BORDER in word)
        for first in range(0, len(plain), 1024):
            part = plain[first:first + 1024]
            ids = self._ids(f" {BORDER} ".join(part))
            borders = np.flatnonzero(ids == self.border)
            ids = np.delete(ids, borders).tobytes()
            cuts = [0, *(4 * (borders - np.arange(len(borders)))).tolist(), len(ids)]
            self.known.update((word, ids[low:high]) for word, low, high in zip(part, cuts[:-1], cuts[1:], strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        lines = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        apart = pc.replace_substring_regex(lines, r"([a-zß-öø-ÿ])([.,;:!?])", r"\1 \2")
        words = pc.split_pattern(apart, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([word for word in distinct if word not in self.known])
        ids = [self.known[word] for word in distinct]
        for word in distinct:
            if len(word) > LONGEST:
                del self.known[word]
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[np.append(0, np.cumsum(words.value_lengths().to_numpy()))].tolist()
        data = joined.buffers()[2].to_pybytes()
        return [data[low:high] for low, high in zip(ends, ends[1:])]


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def cut_pieces(docs: DataFrame, tokenizer: str, text_col: str = "text", room: int = ROOM, end: int = END) -> DataFrame:
    """A row for each piece: the columns of ``docs`` but the text in the struct
    ``doc``, the number of the ``piece``, its ``start`` and ``length`` in
    tokens, and its ``ids`` as little-endian 32-bit integers.  ``task`` and
    ``nth`` number the pieces of one length."""
    name = tokenizer_file(docs.sparkSession, tokenizer)
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc")
    rows = docs.select(rest, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    columns = "piece int, start long, length long, ids binary, task long, nth long"
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, seen = encoder(SparkFiles.get(name)), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                made = []
                for place, ids in enumerate(own.encode(part.column("text"))):
                    ids += last
                    for piece, start in enumerate(range(0, len(ids), 4 * room)):
                        bit = ids[start:start + 4 * room]
                        made.append((place, piece, start // 4, len(bit) // 4, bit, task, seen[len(bit)]))
                        seen[len(bit)] += 1
                places, *values = zip(*made, strict=True)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(places)), *map(pa.array, values, types)],
                                                 ["doc", "piece", "start", "length", "ids", "task", "nth"])

    return rows.mapInArrow(run, StructType([*rows.select("doc").schema, *StructType.fromDDL(columns)]))


def pack(docs: DataFrame, tokenizer: str, text_col: str = "text", room: int = ROOM, end: int = END) -> DataFrame:
    """The pieces of ``docs``, each with its ``sequence_id`` and its ``offset``
    there.  Sequences have no gaps, and all but few are full."""
    pieces = written(cut_pieces(docs, tokenizer, text_col, room, end), "pieces")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    firsts = counts.select(F.col("length").alias("l"), F.col("task").alias("t"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    plan = sorted(fullest_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, room))
    runs = docs.sparkSession.sparkContext.broadcast(np.array(plan, np.int64).reshape(-1, len(Run._fields)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = runs.value.T
        starts = np.searchsorted(length, np.arange(room + 2))  # the runs of each length
        for batch in batches:
            own, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            low, high = starts[own], starts[own + 1]
            while (high - low > 1).any():  # the last run that starts at or before the place
                middle = (low + high) // 2
                low, high = np.where(first[middle] <= nth, middle, low), np.where(first[middle] <= nth, high, middle)
            turn, beside = np.divmod(nth - first[low], copies[low])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[low] + turn), pa.array(offset[low] + beside * own)], [*names, "sequence_id", "offset"])

    names = ["doc", "piece", "start", "length", "ids"]
    numbered = pieces.join(firsts, (F.col("length") == F.col("l")) & (F.col("task") == F.col("t"))).select(
        *names, (F.col("first") + F.col("nth")).alias("nth"))
    return numbered.mapInArrow(place, StructType([*numbered.schema[:-1], *StructType.fromDDL("sequence_id long, offset long")]))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the ids of each sequence, joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each stored document's pieces lie in the packed sequences, and a
    checksum of their ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer).select(
        "doc.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
