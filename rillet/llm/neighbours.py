"""Nearest neighbours by inner product, over one-bit codes.

Vectors are scaled to length one, turned by a random rotation, and kept as the
signs of their components.  Two numbers go with each code: the vector's length
and how well the code points its way.  They make the product of a query with
the code an estimate of the true inner product, with a known bound on its
error.  A vector is compared exactly only if its estimate plus the bound
reaches the ``k``-th best value so far.

Queries are taken in blocks of a fixed size, each of which passes over all
codes once; every task keeps the best of its own vectors.  Vectors that are
null, zero, or hold null or non-finite components take no part, nor do those
whose length differs from most others'.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.mixing import written
from rillet.session import ship_package
from rillet.sources.tables import read_table

QUERIES = 20_000  # in a block: what every task is sent at a time
ROWS = 1024  # codes, and queries, that are compared at a time
CERTAINTY = 3.0  # standard deviations of an estimate's error
ROUNDING = 1e-5  # more than single precision loses of a product, as a part of the two lengths


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` of the vectors that take part."""
    found = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))
    size = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size("vector") == (size["size"] if size else 0))


def encode(vectors: DataFrame) -> DataFrame:
    """The index: ``vec_id`` and ``vector`` with the packed ``code``, the
    vector's ``length`` and the code's ``fit``, the cosine between the two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
                length = np.sqrt((own * own).sum(1))
                turned = (own / length[:, None]).astype(np.float32) @ rotation(own.shape[1])
                code = np.packbits(turned > 0, axis=1)
                fit = np.abs(turned).sum(1) / np.sqrt(own.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(length), pa.array(fit.astype(np.float64))],
                    ["vec_id", "vector", "code", "length", "fit"])

    ship_package(vectors.sparkSession)
    return vectors.mapInArrow(run, "vec_id long, vector array<double>, code binary, length double, fit double")


class Best:
    """The ``k`` best vectors of each query so far, best first."""

    NONE = np.iinfo(np.int64).max  # the id of a place not taken yet

    def __init__(self, queries: np.ndarray, k: int):
        self.k, self.least = k, np.full(len(queries), -np.inf)
        self.vec_id, self.score = np.full((len(queries), k), self.NONE), np.full((len(queries), k), -np.inf)

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        """Only queries with a new vector that reaches their ``k``-th best are sorted."""
        near = score >= self.least[query]
        if not near.any():
            return
        changed, query = np.unique(query[near], return_inverse=True)
        query = np.concatenate((query, np.repeat(np.arange(len(changed)), self.k)))
        vec_id = np.concatenate((vec_id[near], self.vec_id[changed].ravel()))
        score = np.concatenate((score[near], self.score[changed].ravel()))
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        kept = order[np.arange(len(query)) - np.searchsorted(query, query) < self.k]
        self.vec_id[changed], self.score[changed] = vec_id[kept].reshape(-1, self.k), score[kept].reshape(-1, self.k)
        self.least[changed] = self.score[changed, -1]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector id and score of all places taken."""
        query, place = np.nonzero(self.vec_id != self.NONE)
        return query, self.vec_id[query, place], self.score[query, place]


def single(vectors: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Vectors with one more component each, in single precision."""
    return np.column_stack((vectors, more)).astype(np.float32)


def compare(best: Best, ids: np.ndarray, queries: np.ndarray, turned: np.ndarray, rows: tuple[np.ndarray, ...]) -> None:
    """Takes some coded vectors into the best of all queries."""
    vec_id, vector, code, length, fit = rows
    size = queries.shape[1]
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    error = CERTAINTY * length * np.sqrt(np.maximum(0, 1 - fit * fit)) / fit / np.sqrt(max(1, size - 1))
    # One product gives estimate plus bound: the bound is the query's length times the vector's error.
    # The same goes for true products in single precision, of which the pairs let through are picked
    # to be worked out in double precision: one product of two blocks takes less time than many of two vectors.
    asked_length = np.sqrt((queries ** 2).sum(1))
    coded = single(signs * (length / fit / np.sqrt(size))[:, None], error).T
    plain = single(vector, ROUNDING * length).T
    asked_coded, asked_plain = single(turned, asked_length), single(queries, asked_length)
    for start in range(0, len(ids), ROWS):
        part = slice(start, start + ROWS)
        least = best.least[part, None].astype(np.float32)
        passed = (asked_coded[part] @ coded >= least) & (ids[part, None] != vec_id)
        if passed.any():
            passed &= asked_plain[part] @ plain >= least
        query, row = np.nonzero(passed)
        for at in range(0, len(query), ROWS * 64):
            q, r = query[at:at + ROWS * 64] + start, row[at:at + ROWS * 64]
            best.add(q, vec_id[r], (queries[q] * vector[r]).sum(1))


def search(index: DataFrame, queries: DataFrame, k: int = 20, block: int = QUERIES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each vector of ``queries``
    (``vec_id, vector``) the ``k`` of the index with the largest inner product,
    without the vector of its own id.  Equal scores rank by ``vec_id``."""
    ship_package(index.sparkSession)
    queries = written(queries.dropDuplicates(["vec_id"]), "queries")
    blocks = max(1, -(-queries.count() // block))

    def against(sent) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors = sent.value
            best = Best(ids, k)
            turned = vectors.astype(np.float32) @ rotation(vectors.shape[1])
            size = 64  # the first few vectors give a best that spares most of the others
            for batch in batches:
                start = 0
                while start < len(batch):
                    part = batch.slice(start, size)
                    start, size, n = start + size, min(ROWS, 2 * size), len(part)
                    code = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(n, -1)
                    compare(best, ids, vectors, turned, (
                        part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(n, -1), code,
                        part.column(3).to_numpy(), part.column(4).to_numpy()))
            query, vec_id, score = best.rows()
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])

        return index.mapInArrow(run, "query_id long, vec_id long, score double")

    found = []
    for b in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        if len(rows):
            ids, vectors = rows["vec_id"].to_numpy(), rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            found.append(against(index.sparkSession.sparkContext.broadcast((ids, vectors))))
    if not found:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    vectors = usable(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return search(written(encode(vectors), "codes"), vectors.where("vec_id % 20 = 0"))
