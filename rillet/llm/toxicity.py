"""Toxic texts, found by a small convolutional network.

Words are hashed, and so are their first four bytes, which inflected forms of
a stem share; the two embeddings add up.  Filters over one, two and three words
run along the whole text, the strongest answer of each is kept, and a logistic
output turns these into a score from 0 to 1.  The network is trained in numpy
on a bounded sample of labelled texts, half of it toxic where the labels allow.
Words that fewer than two of the sampled texts hold share one embedding.

The score depends on the text alone.  What score makes a text toxic is set for
each language by all its labelled texts that the training doesn't see, in the
proportions in which they occur; a language with fewer than five toxic or five
clean ones among these keeps 0.5.  A null text counts as empty, and a text
without words scores like one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rillet.session import ship_package
from rillet.sources.tables import read_table

WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
SIZE = 12  # of an embedding
SAMPLE = 3000  # labelled texts of each class to learn from, at most
CHUNK = 1 << 16  # words that the filters run over at a time
STEPS = 1 << 12  # of the score, between which limits lie; a power of two keeps their edges exact
SPACES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    """The hashes of all words, and those of their beginnings: two rows."""
    words = (text or "").lower().encode("utf-8", "replace").translate(SPACES).split()
    return np.array([list(map(crc32, words)), [crc32(w[:4], 1) for w in words]], np.uint32)


class Network:
    def __init__(self, known: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.known = known  # sorted hashes; any other is unknown and has place 0
        self.embedding = rng.normal(0, 0.1, (len(known) + 1, SIZE)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.offsets = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = np.full(len(WIDTHS) * FILTERS, 0.5, np.float32)
        self.bias = np.full(1, -2, np.float32)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        return np.where(self.known[at] == hashes, at + 1, 0) if len(self.known) else np.zeros(hashes.shape, np.int64)

    def pooled(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in one text and where it starts."""
        best, where = np.full(len(self.offsets), -np.inf, np.float32), np.zeros(len(self.offsets), np.int64)
        last = max(WIDTHS) - 1
        places = np.pad(places, ((0, 0), (0, last + (places.shape[1] == 0))))  # short texts fill the widest filter too
        for start in range(0, max(1, places.shape[1] - last), CHUNK):
            part = places[:, start:start + CHUNK + last]
            vectors = self.embedding[part[0]] + self.embedding[part[1]]
            n = len(vectors) - last
            answers_at = np.split(vectors @ np.concatenate([w for weights in self.filters for w in weights], axis=1), sum(WIDTHS), axis=1)
            for k, weights in enumerate(self.filters):
                first = sum(WIDTHS[:k])
                answers = answers_at[first][:n]
                for j in range(1, len(weights)):
                    answers = answers + answers_at[first + j][j:j + n]
                top = answers.argmax(0)
                value, own = answers[top, np.arange(FILTERS)], slice(k * FILTERS, (k + 1) * FILTERS)
                where[own] = np.where(value > best[own], top + start, where[own])
                best[own] = np.maximum(best[own], value)
        return best + self.offsets, where

    def score(self, hashes: np.ndarray) -> float:
        strength = np.maximum(self.pooled(self.places(hashes))[0], 0) @ self.output + self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(strength, -30, 30))))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 800, rate: float = 0.05, seed: int = 0) -> None:
        """Gradient descent on the log loss, in which both classes weigh the
        same, with a step per weight that shrinks as its gradients add up."""
        rng = np.random.default_rng(seed)
        texts = [self.places(t) for t in texts]
        weights = [self.embedding, *self.filters, self.offsets, self.output, self.bias]
        gathered = [np.full(w.shape, 1e-3, np.float32) for w in weights]
        share = labels.mean()
        weigh = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        batches = max(1, len(texts) // 32)
        for _ in range(-(-steps // batches)):
            for batch in np.array_split(rng.permutation(len(texts)), batches):
                slopes = [np.zeros_like(w) for w in weights[1:]]
                rows, changes = [], []
                for i in batch:
                    answers, where = self.pooled(texts[i])
                    on = np.maximum(answers, 0)
                    error = (1 / (1 + np.exp(-np.clip(on @ self.output + self.bias[0], -30, 30))) - labels[i]) * weigh[i] / len(batch)
                    slopes[-1] += error
                    slopes[-2] += error * on
                    back = error * self.output * (answers > 0)
                    slopes[-3] += back
                    padded = np.pad(texts[i], ((0, 0), (0, max(WIDTHS))))
                    for k, w in enumerate(self.filters):
                        own = slice(k * FILTERS, (k + 1) * FILTERS)
                        for j in range(len(w)):
                            at = padded[:, where[own] + j]
                            slopes[k][j] += (self.embedding[at[0]] + self.embedding[at[1]]).T * back[own]
                            change = (w[j] * back[own]).T
                            rows += [at[0], at[1]]
                            changes += [change, change]
                for w, g, s in zip(weights[1:], gathered[1:], slopes, strict=True):
                    g += s * s
                    w -= rate * s / np.sqrt(g)
                touched, own = np.unique(np.concatenate(rows), return_inverse=True)
                total = np.zeros((len(touched), SIZE), np.float32)
                np.add.at(total, own, np.concatenate(changes))
                total[touched == 0] = 0
                gathered[0][touched] += total * total
                self.embedding[touched] -= rate * total / np.sqrt(gathered[0][touched])


def common_hashes(texts: list[np.ndarray]) -> np.ndarray:
    """The hashes that at least two texts hold, in order."""
    found, count = np.unique(np.concatenate([np.unique(t) for t in texts] or [np.zeros(0, np.uint32)]), return_counts=True)
    return found[count > 1]


def best_limit(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The limit that puts the fewest texts on the wrong side, from the number
    of texts in each step of the score; of equally good ones, the one nearest
    to 0.5."""
    if clean.sum() < 5 or toxic.sum() < 5:
        return 0.5
    wrong = clean.sum() - np.cumsum(clean) + clean + np.cumsum(toxic) - toxic
    limits = np.arange(len(wrong)) / STEPS
    return float(limits[np.lexsort((np.abs(limits - 0.5), wrong))[0]])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 0) -> tuple[Network, list[int]]:
    """A network, and the ids it has learnt from, by texts of ``docs``
    (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks.

    At most ``sample`` texts of each class are drawn by a hash of their id; a
    quarter of them is left for setting limits.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    chosen = None
    for toxic in (0, 1):
        part = labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").distinct().orderBy(draw, "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    texts, marks, ids = [], [], []
    for row in docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toLocalIterator():
        if crc32(str(row.doc_id).encode(), 7) % 4:
            texts.append(word_hashes(row.text))
            marks.append(row.toxic)
            ids.append(row.doc_id)
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    texts, marks = [texts[i] for i in order], np.array(marks, np.float32)[order]
    network = Network(common_hashes(texts), seed)
    if texts:
        network.train(texts, marks, seed=seed)
    return network, sorted(set(ids))


def find_limits(docs: DataFrame, labels: DataFrame, network: Network, learnt: list[int]) -> dict[str | None, float]:
    """The limit of each language in ``docs`` (``doc_id, text, lang``), from all
    texts that ``labels`` marks but those ``learnt``."""
    seen = docs.sparkSession.createDataFrame([(i,) for i in learnt], "doc_id long")
    rest = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct().join(F.broadcast(seen), "doc_id", "left_anti")
    step = F.floor(F.col("score") * STEPS).cast("int").alias("step")
    # Texts are scored where they are read: only their scores travel to the labels.
    scored = score_texts(docs.select("doc_id", "text", "lang"), network).select("doc.doc_id", "doc.lang", step)
    counts: dict[str | None, np.ndarray] = {}
    for row in scored.join(rest, "doc_id").groupBy("lang", "toxic", "step").count().toLocalIterator():
        counts.setdefault(row.lang, np.zeros((2, STEPS + 1), np.int64))[row.toxic, row.step] = row["count"]
    return {lang: best_limit(*own) for lang, own in counts.items()}


def score_texts(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """A row for each row of ``docs``: the struct ``doc`` with its columns and
    the ``score`` of its text."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(network)  # its size follows from the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            scores = [own.score(word_hashes(t.as_py())) for t in batch.column("doc").field(text_col)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores, pa.float64())], ["doc", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("score", DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose score stays below the limit of their language."""
    network, learnt = learn(docs, labels)
    limit = F.lit(0.5)
    for lang, value in find_limits(docs.withColumn("lang", F.col(lang_col)), labels, network, learnt).items():
        limit = F.when(F.col("doc." + lang_col).eqNullSafe(F.lit(lang)), value).otherwise(limit)
    return score_texts(docs, network).where(F.col("score") < limit).select("doc.*")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a fifth of them are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each stored document, from a network that has
    seen no label of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    network, _ = learn(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_texts(docs.select("doc_id", "text"), network).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
