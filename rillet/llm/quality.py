"""Text quality by the perplexity of a language model of trusted texts.

The model is an interpolated Kneser-Ney model of pairs of words, with three
discounts for each length of n-gram.  Its tables grow with the trusted texts,
so they stay in Spark: counting, discounting and smoothing are groupings and
joins by word.

The logarithm of a text's probability is a sum with one term for each of its
words and one for each of its pairs, and what the model hasn't seen adds
nothing to it.  Texts therefore send the hashes of their words and pairs to the
shard of the model that would know them, and add up what comes back.  The
``COMMON`` entries that trusted texts use most go to all tasks instead, so no
shard has to answer for a word that every text holds.

Pairs outweigh the texts they come from, so they are counted, smoothed and
looked up in parts, by their hashes.  What a part needs on disk is given back
before the next one begins.  The price is that texts are split into words once
for each part.

A fifth of the trusted texts teaches the model nothing.  It sets the limits:
a text is kept if its perplexity does not exceed that of nearly all of these
texts in its language, however few they are.  Only languages without any are
measured by the texts of all.  A text without words, null or empty, has no
perplexity and is not kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.mixing import written
from rillet.llm.repeats import NO_ID, chunks
from rillet.session import new_work_path, ship_package
from rillet.sources.tables import read_table

SHARE = 0.995  # of the trusted texts of a language stay within its limit
COMMON = 1 << 20  # entries of the model that all tasks have: 12 MB
BUCKET = 4_000_000  # words whose hashes meet one shard of the model
COUNTED, ASKED = 4, 2  # parts in which pairs are counted, and looked up
MOST = 1 << 16  # texts whose places fit two bytes
BEGIN, END = 1, 2  # stand for the edges of a text among the hashes of its words
LETTER, SIGN = 1, 2  # what words and punctuation consist of; 0 is space
KINDS = np.array([0 if b in b" \t\n\r\f\v" else LETTER if b > 127 or chr(b).isalnum() else SIGN for b in range(256)], np.uint8)
ONE_DIGIT = bytes(48 if 48 <= b < 58 else b for b in range(256))
BLOCK = 1 << 17  # bytes that are hashed at a time, few enough for a processor's cache
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2 ** 64
DEALT = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("places", pa.binary()), ("keys", pa.binary()),
                   ("ids", pa.binary()), ("marks", pa.binary()), ("totals", pa.binary()), ("sizes", pa.binary())])
ANSWERS = pa.schema([f for f in DEALT if f.name not in ("bucket", "keys")])
SUMS = pa.schema([("id", pa.int64()), ("mark", pa.int64()), ("total", pa.float64()), ("size", pa.int64())])
FREED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Here, Spark deletes the shuffle files of a query as soon as it ends."""
    before = spark.conf.get(FREED, None)
    spark.conf.set(FREED, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREED)
        else:
            spark.conf.set(FREED, before)


def store(frame: DataFrame, path: str) -> None:
    """Adds the rows to those in ``path``."""
    with shuffles_freed(frame.sparkSession):
        frame.write.mode("append").option("compression", "zstd").parquet(path)


def give_back(spark: SparkSession, path: str) -> None:
    """Empties a folder that ``store`` has filled in this run."""
    spark.range(0).write.mode("overwrite").parquet(path)


@lru_cache(1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``BASE`` and of its inverse."""
    steps = np.ones((2, n), np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(steps, axis=1))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words and punctuation of all texts, each text's between
    those of its edges; and how many each text has, edges included."""
    own = [(t or "").lower().encode("utf-8", "replace").translate(ONE_DIGIT) + b" " for t in texts]
    block = np.cumsum([0, *map(len, own)]) // BLOCK
    ends = [0, *(np.flatnonzero(np.diff(block)) + 1), len(own)]  # each block but the last reaches the next multiple
    words, sizes = zip(*(hash_block(own[i:j]) for i, j in pairwise(ends) if i < j), strict=True)
    return np.concatenate(words), np.concatenate(sizes)


def hash_block(own: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The same for texts that end in a space.

    Their bytes form one polynomial.  A word's hash is the difference of two of
    its partial sums, moved back to the word's start.
    """
    data = np.frombuffer(b"".join(own), np.uint8)
    kinds = KINDS[data]
    cuts = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))  # the last byte is a space, so each run ends at the next cut
    starts = np.flatnonzero(kinds[cuts])
    starts, ends = cuts[starts], cuts[starts + 1]
    there, back = powers(1 << (len(data) | BLOCK).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * there[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * back[starts]
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):  # spreads each bit over all
        hashes = (hashes ^ hashes >> np.uint64(33)) * np.uint64(factor)
    hashes ^= hashes >> np.uint64(33)
    before = np.searchsorted(starts, np.cumsum([0, *map(len, own)]))  # words before each text
    sizes = np.diff(before) + 2
    last = np.cumsum(sizes) - 1
    words, inner = np.empty(len(hashes) + 2 * len(own), np.uint64), np.ones(len(hashes) + 2 * len(own), bool)
    words[last - sizes + 1], words[last] = BEGIN, END
    inner[last - sizes + 1] = inner[last] = False
    words[inner] = hashes
    return words, sizes


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """By bits that neither choose a shard nor tell its entries apart."""
    return (keys >> np.uint64(32) & np.uint64(0xFF)) % np.uint64(parts)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(1) | first >> np.uint64(63)) ^ second


def pair_hash(first: str, second: str) -> Column:
    """The same in Spark."""
    turned = F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63))
    return turned.bitwiseXOR(F.col(second))


def count_pairs(texts: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """``(first, second, n)``: how often words follow each other in ``texts
    (id, mark, text)``, for the pairs of one part."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in chunks(batches):
            words, _ = word_hashes([d[2] for d in docs])
            first, second = words[:-1], words[1:]
            keys = pair_hashes(first, second)
            inside = (first != END) & (part_of(keys, parts) == part)
            first, second = first[inside], second[inside]
            _, at, n = np.unique(keys[inside], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(first[at].view(np.int64)), pa.array(second[at].view(np.int64)), pa.array(n)],
                                             ["first", "second", "n"])

    return texts.mapInArrow(run, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame, n: str) -> list[float]:
    """What is taken off counts of one, two, and three or more."""
    ones, twos, threes, fours = counts.agg(*[F.count_if(F.col(n) == k) for k in range(1, 5)]).first()
    rate = ones / (ones + 2 * twos) if ones else 0.5
    return [min(k, max(0.1, k - (k + 1) * rate * more / own)) if own else 0.5
            for k, own, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]


def discount(n: str, off: list[float]) -> Column:
    return F.when(F.col(n) == 1, off[0]).when(F.col(n) == 2, off[1]).otherwise(off[2])


def count_in_parts(texts: DataFrame, ids: DataFrame | None) -> list[str]:
    """The folders with the counts of each part's pairs."""
    spark = texts.sparkSession
    chosen = new_work_path(spark, "trusted-texts")
    if ids is not None:
        for part in range(COUNTED):
            some = texts.where(F.pmod(F.xxhash64("id"), F.lit(COUNTED)) == part)
            store(some.join(ids, F.col("id") == F.col("own"), "left_semi"), chosen)
        texts = spark.read.parquet(chosen)
    paths = [new_work_path(spark, "pairs") for _ in range(COUNTED)]
    for part, path in enumerate(paths):
        store(count_pairs(texts, part, COUNTED), path)
    if ids is not None:
        give_back(spark, chosen)
    return paths


def learn(texts: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, float]:
    """``(key, value, n)``, what each word and pair adds to the logarithm of a
    text's probability, and what every word adds, known or not.  ``ids (own)``
    names the texts to learn from, all if None."""
    spark = texts.sparkSession
    paths = count_in_parts(texts, ids)
    pairs = spark.read.parquet(*paths)
    off = discounts(pairs, "n")
    contexts = pairs.groupBy(F.col("first").alias("word")).agg(
        F.sum("n").alias("uses"), F.sum(discount("n", off)).alias("spare"))
    followers = pairs.groupBy(F.col("second").alias("follower")).agg(
        F.count(F.lit(1)).alias("before"), F.sum("n").alias("times"))
    store(contexts.join(followers, F.col("word") == F.col("follower"), "full")
          .select(F.coalesce("word", "follower").alias("word"), "uses", "spare", "before", "times"), known_words := new_work_path(spark, "words"))
    words = spark.read.parquet(known_words)
    off_words = discounts(words, "before")
    kinds, known, spare = words.agg(F.sum("before"), F.count("before"), F.sum(F.when(F.col("before") > 0, discount("before", off_words)))).first()
    if not kinds:
        return words.select(F.col("word").alias("key"), F.lit(0.0).alias("value"), F.lit(0).cast("long").alias("n")), 0.0
    unknown = spare / kinds / (known + 1)

    alone = (F.col("before") - discount("before", off_words)) / kinds + unknown
    rest = F.col("spare") / F.col("uses")
    value = F.coalesce(F.ln(alone / unknown), F.lit(0.0)) + F.coalesce(F.ln(rest), F.lit(0.0))
    model = new_work_path(spark, "language-model")
    store(words.select(F.col("word").alias("key"), value.cast("float").alias("value"), F.greatest("uses", "times").alias("n")), model)
    both = (F.col("n") - discount("n", off)) / F.col("uses") + F.col("rest") * F.col("alone")
    for path in paths:
        seen = (spark.read.parquet(path).join(words.select(F.col("word").alias("first"), "uses", rest.alias("rest")), "first")
                .join(words.select(F.col("word").alias("second"), alone.alias("alone")), "second"))
        store(seen.select(pair_hash("first", "second").alias("key"), F.ln(both / F.col("rest") / F.col("alone")).cast("float").alias("value"), "n"), model)
        give_back(spark, path)
    return spark.read.parquet(model), float(np.log(unknown))


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are among the sorted ``known`` ones, and all values."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    found = known[at] == keys
    return found, np.where(found, values[at], 0.0)


def most_used(model: DataFrame) -> Column:
    """Picks the entries used most often, at most ``COMMON`` of them."""
    step = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in model.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a few hundred steps
        total += row["count"]
        if total > COMMON:
            break
        least = row["step"]
    return F.lit(False) if least is None else step >= least


def log_probabilities(texts: DataFrame, model: DataFrame, unknown: float, buckets: int) -> DataFrame:
    """``(id, mark, total, size)`` for ``texts (id, mark, text)``: the logarithm
    of the text's probability and its number of words, its end included.
    ``texts`` must come in the same order whenever a task reads them again."""
    ship_package(texts.sparkSession)
    path = new_work_path(texts.sparkSession, "sums")
    for part in range(ASKED):
        own = F.shiftrightunsigned("key", 32).bitwiseAND(F.lit(0xFF)) % ASKED == part
        store(ask(texts, model.where(own), unknown, buckets, part), path)
    return texts.sparkSession.read.parquet(path).groupBy("id", "mark").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))


def ask(texts: DataFrame, model: DataFrame, unknown: float, buckets: int, part: int) -> DataFrame:
    """What one part of the model adds to the sums; the first also adds what
    doesn't depend on the model.  Hashes travel with the places of their texts
    in a chunk, and answers return to the chunk."""
    known_to_all = most_used(model)
    common = model.where(known_to_all).select("key", "value").toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    sent = texts.sparkSession.sparkContext.broadcast((keys[order], common["value"].to_numpy()[order].astype(np.float32)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, docs in enumerate(c[i:i + MOST] for c in chunks(batches) for i in range(0, len(c), MOST)):
            ids, marks = (np.array([d[i] for d in docs], np.int64) for i in (0, 1))
            words, sizes = word_hashes([d[2] for d in docs])
            doc = np.repeat(np.arange(len(docs)), sizes)
            pairs = pair_hashes(words[:-1], words[1:])
            here, inside = part_of(words, ASKED) == part, (words[:-1] != END) & (part_of(pairs, ASKED) == part)
            own, doc = np.concatenate([words[here], pairs[inside]]), np.concatenate([doc[here], doc[1:][inside]])
            order = np.argsort(own)  # neighbours in the model are looked up together
            own, doc = own[order], doc[order]
            found, values = look_up(own, *sent.value)
            sizes = (sizes - 1) * (part == 0)
            totals = np.bincount(doc, values, len(docs)) + sizes * unknown
            chunk = task << 32 | number
            rows = [[(task + number) % buckets, chunk, b"", b"", *(x.tobytes() for x in (ids, marks, totals, sizes))]]
            own, doc = own[~found], doc[~found]
            bucket = (own >> np.uint64(40)) % np.uint64(buckets)
            order = np.lexsort((doc, bucket))
            own, doc = (own[order] & np.uint64(0x7FFFFFFF)).astype(np.int32), doc[order].astype(np.uint16)
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(ends)):
                some = slice(ends[b], ends[b + 1])
                rows.append([int(b), chunk, doc[some].tobytes(), own[some].tobytes(), b"", b"", b"", b""])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), DEALT, strict=True)], schema=DEALT)

    def meet(dealt: pa.Table, shard: pa.Table) -> pa.Table:
        known, values = shard["key"].to_numpy(), shard["value"].to_numpy()
        order = np.argsort(known)
        known, values = known[order], values[order]
        made = []
        for row in (r for batch in dealt.to_batches(64) for r in batch.to_pylist()):
            if not row["ids"]:
                totals = np.bincount(np.frombuffer(row["places"], np.uint16), look_up(np.frombuffer(row["keys"], np.int32), known, values)[1])
                told = np.flatnonzero(totals)
                row |= {"places": told.astype(np.uint16).tobytes(), "totals": totals[told].tobytes()}
            made.append({f.name: row[f.name] for f in ANSWERS})
        return pa.Table.from_pylist(made, ANSWERS)

    def add_up(answers: pa.Table) -> pa.Table:
        rows = answers.to_pylist()
        own = next(r for r in rows if r["ids"])
        totals = np.frombuffer(own["totals"]).copy()
        for row in rows:
            if not row["ids"]:
                totals[np.frombuffer(row["places"], np.uint16)] += np.frombuffer(row["totals"])
        return pa.Table.from_arrays([pa.array(x) for x in (*(np.frombuffer(own[k], np.int64) for k in ("ids", "marks")), totals, np.frombuffer(own["sizes"], np.int64))], schema=SUMS)

    # Shards tell entries apart by a part of the hash, so they hold no more of them than they must.
    shards = model.where(~known_to_all).select(F.pmod(F.shiftrightunsigned("key", 40), F.lit(buckets)).cast("int").alias("bucket"),
                                               F.col("key").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("key"), F.col("value").cast("float").alias("value"))
    texts_of_chunk = "chunk long, places binary, ids binary, marks binary, totals binary, sizes binary"
    dealt = texts.mapInArrow(deal, "bucket int, chunk long, places binary, keys binary, ids binary, marks binary, totals binary, sizes binary")
    answers = dealt.groupBy("bucket").cogroup(shards.groupBy("bucket")).applyInArrow(meet, texts_of_chunk)
    return answers.groupBy("chunk").applyInArrow(add_up, "id long, mark long, total double, size long")


def judge(docs: DataFrame, trusted: DataFrame, share: float = SHARE) -> DataFrame:
    """``doc_id, lang, perplexity, limit, kept`` for each row of ``docs``
    (``doc_id, text, lang``); ``trusted (doc_id)`` names the texts to learn from."""
    own_id, mark = F.coalesce("doc_id", F.lit(NO_ID)).cast("long"), F.xxhash64("text")
    texts = docs.select(own_id.alias("id"), mark.alias("mark"), "text")
    ids = written(trusted.select(F.col("doc_id").cast("long").alias("own")).where("own is not null").distinct()
                  .withColumn("aside", F.pmod(F.xxhash64("own"), F.lit(5)) == 0), "trusted")
    model, unknown = learn(texts, ids.where("not aside"))
    letters = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    found = log_probabilities(texts, model, unknown, 1 + letters // (6 * BUCKET * ASKED))

    # Rows that repeat both id and text add up to one sum, whose mean is that of each.
    mean = F.when(F.col("worded"), F.exp(-F.col("total") / F.col("size")))
    rows = docs.select("doc_id", "lang", own_id.alias("own_id"), mark.alias("own_mark"), F.col("text").rlike(r"\S").alias("worded"))
    scored = written(rows.join(found, (F.col("own_id") == F.col("id")) & (F.col("own_mark") == F.col("mark")), "left")
                     .select("doc_id", "lang", mean.alias("perplexity")), "perplexities")
    known = scored.join(ids.where("aside"), F.col("doc_id") == F.col("own"), "left_semi").where("perplexity is not null")
    quantile = F.percentile_approx("perplexity", share, 10_000).alias("limit")
    everything = known.agg(quantile).first()["limit"]
    limits = known.groupBy(F.col("lang").alias("own_lang")).agg(quantile)
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("own_lang")), "left").select(
        "doc_id", "lang", "perplexity", F.coalesce("limit", F.lit(everything).cast("double")).alias("limit")
    ).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of each stored document under a model of the texts that
    are labelled as good, and whether it stays within its language's limit."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge(read_table(spark, data_dir, "documents"), trusted)
