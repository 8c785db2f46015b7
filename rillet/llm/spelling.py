"""Spelling variants: words that differ by one character, found over grams of
variable length.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  A word's form is its most frequent near word, if that is at
least ``DOMINANT`` times as frequent; following forms leads to its root.

Words are cut into grams by a dictionary of frequent grams.  Between two border
marks, a gram starts at each place and grows while it is frequent, up to as
many characters as the shortest word has.  What a gram holds depends on nothing
outside it, so one edit affects only the grams that cover its place; the most
that any place of the word has is the word's own bound.  Near words therefore
share a gram among those that are left, and a word enters only the lists of
its rarest grams, one more than the bound.  Words that meet in a list are
verified character by character, and a pair counts in the first list that both
are in.

The dictionary holds grams that more than one in ``DICTIONARY`` of all places
has, hence at most ``DICTIONARY`` of each length, however many words there are.

A null text has no words.  Rows that repeat a text count each time.  Words of
any length are compared whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.mixing import written
from rillet.session import ship_package

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 5  # characters of a word
OCCURRENCES = 3  # of a word in the corpus, at least
DOMINANT = 2  # times as frequent as the word that it is the form of
DICTIONARY = 50_000
EDGE = 32  # characters at either end of a word that are compared as arrays
GRAMS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 16


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, shortest: int = SHORTEST,
                occurrences: int = OCCURRENCES) -> DataFrame:
    """``(word, n)``: the runs of ``letters``, A-Z in lower case, that are long
    and frequent enough, and how often each occurs."""
    capitals = "".join(map(chr, range(65, 91)))
    runs = F.regexp_extract_all(F.translate(text_col, capitals, capitals.lower()), F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The gram dictionary: how often each frequent gram of two to ``longest``
    characters occurs in ``words``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter[str] = Counter()

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())], ["gram", "n"])

        for batch in batches:
            for word in batch.column("word").to_pylist():
                marked = f"\x02{word}\x03"
                for length in range(2, longest + 1):
                    grams.update(marked[i:i + length] for i in range(len(marked) - length + 1))
                if len(grams) > GRAMS_AT_ONCE:
                    yield packed()
                    grams.clear()
        yield packed()

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    found = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in found.where(F.col("n") > max(20, places // DICTIONARY)).collect()}


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The grams of ``word`` whose lists it enters, the rarest first.  A word
    that is near shares at least one of them."""
    marked = f"\x02{word}\x03"
    covering = [0] * (len(marked) + 1)  # grams that start at a place less those that ended before it
    grams = set()
    for start in range(len(marked) - 1):
        end = start + 2
        while end < len(marked) and end - start < longest and marked[start:end] in frequent:
            end += 1
        grams.add(marked[start:end])
        covering[start] += 1
        covering[end] -= 1
    affected = most = 0
    for place, change in enumerate(covering[:-2]):
        affected += change
        most = max(most, affected if place else 0)  # no edit touches the border marks
    return sorted(grams, key=lambda g: (frequent.get(g, 0), g))[:most + 1]


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


class Words:
    """Words as arrays of characters, to verify many pairs at a time."""

    def __init__(self, words: list[str]):
        self.words, self.length = words, np.array([len(w) for w in words], np.int64)
        self.head, self.tail = np.zeros((len(words), EDGE), np.uint32), np.zeros((len(words), EDGE), np.uint32)
        sizes = np.minimum(self.length, EDGE)
        place = np.arange(EDGE)
        for side, part in ((self.head, lambda w: w[:EDGE]), (self.tail, lambda w: w[::-1][:EDGE])):
            side[place < sizes[:, None]] = np.frombuffer("".join(map(part, words)).encode("utf-32-le", "surrogatepass"), "<u4")
        self.letters = np.zeros(len(words), np.uint64)  # a bit for each character that the word's ends have
        for side in (self.head, self.tail):
            self.letters |= np.bitwise_or.reduce(np.where(side > 0, np.uint64(1) << (side % 64).astype(np.uint64), np.uint64(0)), 1)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs of places ``a`` and ``b`` are near; ``b`` holds
        the longer words."""
        # One edit changes at most two characters; at the ends of a long word two more may come into sight.
        some = np.flatnonzero(np.bitwise_count(self.letters[a] ^ self.letters[b]) <= np.where(self.length[b] > EDGE, 6, 2))
        a, b = a[some], b[some]
        same = [np.where((e := side[a] == side[b]).all(1), EDGE, (~e).argmax(1)) for side in (self.head, self.tail)]
        good = (same[0] + same[1] >= self.length[b] - 1) | (np.maximum(*same) == EDGE)
        some, a, b = some[good], a[good], b[good]
        long = np.flatnonzero(self.length[b] > EDGE)
        good = np.ones(len(some), bool)
        good[long] = [one_edit(self.words[a[i]], self.words[b[i]]) for i in long]
        return some[good]


def near_in_lists(lists: np.ndarray, own: Words, grams: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows ordered by list and length: how many near words each has that
    it shares no earlier list with, and the place of the one among these that
    comes first in ``order``, -1 for none."""
    rank = np.empty(len(lists), np.int64)
    rank[order] = np.arange(len(lists))
    count, best = np.zeros(len(lists), np.int64), np.full(len(lists), len(lists))
    at, apart = np.arange(len(lists)), 0
    while True:  # compares each with the next, then with the one after it, and so on
        apart += 1
        at = at[at + apart < len(lists)]
        at = at[(lists[at] == lists[at + apart]) & (own.length[at + apart] - own.length[at] <= 1)]
        if not len(at):
            return count, np.append(order, -1)[best]
        a = at[own.near(at, at + apart)]
        b = a + apart
        shared = (grams[a][:, :, None] == grams[b][:, None, :]) & (grams[a] != 0)[:, :, None]
        first = np.take_along_axis(grams[a], shared.any(2).argmax(1)[:, None], 1)[:, 0] == lists[a]
        for x, y in ((a[first], b[first]), (b[first], a[first])):
            np.add.at(count, x, 1)
            np.minimum.at(best, x, rank[y])


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(word, n, n_near, near, near_n)`` for each of the distinct ``words``:
    how many are near it, and the most frequent of them, if any."""
    spark = words.sparkSession
    ship_package(spark)
    frequent = spark.sparkContext.broadcast(frequent_grams(words, shortest))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                grams = [xxh64_intdigest(g) >> 1 or 1 for g in rarest_grams(word, frequent.value, shortest)]
                rows += [(g, len(word), word, n, grams) for g in dict.fromkeys(grams)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.list_(pa.int64())), strict=True)],
                ["list", "length", "word", "n", "grams"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                table = pa.Table.from_batches(held).combine_chunks()
                lists = table.column("list").to_numpy()
                whole = int(np.flatnonzero(lists != lists[-1])[-1]) + 1 if lists[0] != lists[-1] else 0  # the last list may go on
                if whole:
                    yield met(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield met(pa.Table.from_batches(held))

    def met(table: pa.Table) -> pa.RecordBatch:
        lists, n = table.column("list").to_numpy(), table.column("n").to_numpy()
        words = table.column("word").to_pylist()
        kept = table.column("grams").combine_chunks()
        sizes = kept.value_lengths().to_numpy()
        grams = np.zeros((len(n), sizes.max(initial=1)), np.int64)
        grams[np.arange(grams.shape[1]) < sizes[:, None]] = kept.flatten().to_numpy()
        order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy().astype(np.int64)  # words by code points
        count, best = near_in_lists(lists, Words(words), grams, order)
        tell = np.flatnonzero((count > 0) | (lists == grams[:, 0]))  # each word has a row at least
        near = [(words[i], int(n[i])) if i >= 0 else (None, None) for i in best[tell]]
        return pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in tell], pa.string()), pa.array(n[tell]), pa.array(count[tell]),
             pa.array([w for w, _ in near], pa.string()), pa.array([m for _, m in near], pa.int64())], ["word", "n", "n_near", "near", "near_n"])

    entries = words.select("word", "n").mapInArrow(cut, "list long, length int, word string, n long, grams array<long>")
    found = entries.repartition("list").sortWithinPartitions("list", "length").mapInArrow(
        meet, "word string, n long, n_near long, near string, near_n long")
    first = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n", "n_near", F.col("first.near").alias("near"), (-F.col("first.n")).alias("near_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, dominant: float = DOMINANT,
                      **options) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for the words of all texts.
    ``form`` is null for a word without one, which is its own ``root``."""
    words = written(word_counts(docs, text_col, shortest=shortest, **options), "words")
    has_form = F.col("near_n") >= dominant * F.col("n")
    formed = written(near_words(words, shortest).select(
        "word", "n", "n_near", F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n")), "forms")
    return formed.join(roots(formed.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def roots(formed: DataFrame) -> DataFrame:
    """``(word, root)`` for words that have a ``form``.  Each round doubles the
    steps that are taken; forms grow in frequency, so the rounds are few."""
    steps = written(formed.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        if further.where("moved").isEmpty():
            return steps
        steps = further.select("word", "root")
