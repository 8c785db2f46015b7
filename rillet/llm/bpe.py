"""Byte-level BPE encoding and decoding.

A text is cut by the vocabulary's split pattern, and each piece is encoded on
its own. A trie of all tokens, whose bytes are read as Latin-1, gives the
longest token at a place. The encoder takes longest tokens and steps back to
shorter ones wherever two neighbours are not what merging would give for them.
Whether two tokens can stand side by side is worked out once and remembered;
places from which no encoding follows are marked, so a piece takes time in
proportion to its length. A sequence of tokens in which all neighbours are
compatible is exactly the one that merging pairs by rank arrives at.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillet.session import ship_package
from rillet.sources.tables import read_table

# The alternative for letters comes first: it is the most frequent one, and no match of a later one starts like it.
SPLIT = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 18  # pieces that a worker keeps with their ids
NEVER = 1 << 31
TEXTS_AT_ONCE = 256


class Codec:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(split).findall
        self.shorter = {}  # a token's longest proper beginning that is a token
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.sizes.values())
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token, rank in ranks.items():
            self.trie.add_word(token.decode("latin-1"))
            self.shorter[rank] = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), -1)
        self.pairs: dict[int, bool] = {}
        self.encode_piece = lru_cache(REMEMBERED)(self._encode_piece)
        self.edges = lru_cache(None)(self._edges)

    def _edges(self, rank: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """The parts that stand at the token's left and at its right end while
        it is merged, each with the rank of the merge that ends it; None for a
        token that merging never makes."""
        token = self.bytes_of[rank]
        parts = [token[i:i + 1] for i in range(len(token))]
        first, last = [], []
        while len(parts) > 1:
            low, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if low == NEVER:
                return None
            if at == 0:
                first.append((parts[0], low))
            if at == len(parts) - 2:
                last.append((parts[-1], low))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (token, NEVER)], [*last, (token, NEVER)]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives just these two:
        no merge across their border comes before those that end its parts.
        At the start of a piece, where ``left`` is -1, any token that merging
        makes can stand."""
        edges = self.edges(right)
        if edges is None or left < 0:
            return edges is not None
        for x, end_x in self.edges(left)[1]:
            for y, end_y in edges[0]:
                rank = self.ranks.get(x + y, NEVER)
                if rank < end_x and rank <= end_y:
                    return False
        return True

    def _encode_piece(self, piece: str) -> bytes:
        data, rank_of = piece.encode("utf-8"), self.ranks.get
        whole = rank_of(data)
        if whole is not None:
            return array("I", (whole,)).tobytes()
        text, size = data.decode("latin-1"), len(data)
        known, sizes, shorter = self.pairs.get, self.sizes, self.shorter
        tokens: list[int] = []
        dead = bytearray(size + 1)  # places from which no encoding follows
        at, left, token = 0, -1, None
        while at < size:
            if token is None:
                for end in range(at + self.trie.longest_prefix(text[at:at + self.longest]), at, -1):
                    token = rank_of(data[at:end])
                    if token is not None:
                        break
                else:
                    token = -1
            if token < 0:
                dead[at] = 1
                token = shorter[tokens.pop()]
                at -= sizes[left]
                left = tokens[-1] if tokens else -1
                continue
            end = at + sizes[token]
            if not dead[end]:
                fits = known(left << 32 | token)
                if fits if fits is not None else self.fit(left, token):
                    tokens.append(token)
                    at, left, token = end, token, None
                    continue
            token = shorter[token]
        return array("I", tokens).tobytes()

    def fit(self, left: int, right: int) -> bool:
        """``_compatible``, remembered for as many pairs as there are pieces."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left << 32 | right] = fits = self._compatible(left, right)
        return fits

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers of this machine."""
        return b"".join(map(self.encode_piece, self.pieces(text)))

    def forget(self) -> None:
        """Drops what was remembered of the texts so far."""
        self.encode_piece.cache_clear()
        self.pairs.clear()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(2)
def codec(path: str) -> Codec:
    """The codec of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def tokenizer_file(spark: SparkSession, path: str) -> str:
    """Sends the rank file to all executors; returns its name there."""
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def each_text(docs: DataFrame, ranks: str, text_col: str, columns: str,
              work: Callable[[Codec, str], tuple]) -> DataFrame:
    """A row for each row of ``docs``: its columns but the text in the struct
    ``doc``, and the ``columns`` that ``work`` returns for the text."""
    name = tokenizer_file(docs.sparkSession, ranks)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc")
    rows = docs.select(rest, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([rows.schema["doc"], *StructType.fromDDL(columns)])
    types = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(SparkFiles.get(name))
        try:
            for batch in batches:
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    part = batch.slice(start, TEXTS_AT_ONCE)
                    made = zip(*(work(own, text.as_py()) for text in part.column("text")), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc"), *(pa.array(m, f.type) for m, f in zip(made, types, strict=True))], ["doc", *types.names])
        finally:
            own.forget()  # the worker may go on to other work, which needs the memory

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """Each row's token ``ids``, and the ``decoded`` text made from them again."""
    def work(own: Codec, text: str) -> tuple:
        ids = array("I", own.encode(text))
        return ids, own.decode(ids).decode("utf-8")

    return each_text(docs, ranks, text_col, "ids array<int>, decoded string", work)


def token_digests(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """Each row's number of tokens and digests of its ids and decoded bytes."""
    def work(own: Codec, text: str) -> tuple:
        ids = array("I", own.encode(text))
        decoded = hashlib.sha256(own.decode(ids)).hexdigest()
        if sys.byteorder == "big":
            ids.byteswap()
        return len(ids), hashlib.sha256(ids).hexdigest(), decoded

    return each_text(docs, ranks, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", work)


def document_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """For each stored document: its number of tokens, a digest of their ids as
    little-endian 32-bit integers, and a digest of the bytes they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
