"""Packed sequences against the tokenizer itself, on texts made up for the test."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return path, lambda text: whole.encode(text or "", add_special_tokens=False).ids


def made_up(seed, n):
    rng = random.Random(seed)
    pieces = ["word", "Don't", " ", "  ", "\n", "\t", "\r\n", " ", "\x1c", "́e", "é", "ΣΑΣ", "İ", "é", "中文", "🙂", "12", "<|endoftext|>", "!?", " "]
    return ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(n)]


def test_words_encode_as_whole_texts(tokenizer):
    path, ids = tokenizer
    texts = made_up(1, 2000)
    own = packing.Encoder(path)
    for start in range(0, len(texts), 100):
        for text, made in zip(texts[start:start + 100], own.encode(pa.array(texts[start:start + 100])), strict=True):
            assert np.frombuffer(made, "<u4").tolist() == ids(text)


def test_sequences_hold_every_document(spark, tokenizer):
    path, ids = tokenizer
    texts = [*made_up(2, 300), None, "", "long text, " * 900, "long text, " * 900, "x" * 5000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "piece long, text string, ids string")  # ids repeat
    packed = packing.pack(docs.repartition(7), path, room=256).cache()
    rows = sorted(packed.select("doc.piece", F.col("piece").alias("part"), "start", "length", "ids", "sequence_id", "offset").collect(),
                  key=lambda r: (r.sequence_id, r.offset))
    wanted = Counter()
    for i, text in enumerate(texts):
        own = [*ids(text), packing.END]
        wanted.update((i // 2, s // 256, s, tuple(own[s:s + 256])) for s in range(0, len(own), 256))
    assert Counter((r.piece, r.part, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == wanted
    end = {}
    for r in rows:  # no gap, no overlap, no sequence too long
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 256 and len(end) == -(-sum(end.values()) // 256)
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert {s: len(i) // 4 for s, i in joined.items()} == end
    assert zlib.crc32(joined[rows[0].sequence_id]) == zlib.crc32(b"".join(r.ids for r in rows if r.sequence_id == rows[0].sequence_id))
    assert packing.pack(docs.limit(0), path).count() == 0


def fills(runs):
    """The lengths in each sequence of a plan, and how many pieces it places."""
    used, times = Counter(), {}
    for run in runs:
        used[run.sequence] += run.length * run.copies
    starts = sorted(used)
    for start, after in zip(starts, [*starts[1:], None]):
        times[start] = after and after - start
    return used, times


def test_each_sequence_is_the_fullest_possible():
    rng = random.Random(3)
    for _ in range(60):
        room = rng.randint(5, 40)
        left = Counter(rng.randint(1, room) for _ in range(rng.randint(1, 25)))
        runs = packing.fullest_sequences(dict(left), room)
        used, times = fills(runs)
        for start, repeated in times.items():
            own = [r for r in runs if r.sequence == start]
            for _ in range(repeated or 1):
                sums = {0}
                for length, many in left.items():
                    for _ in range(many):
                        sums |= {s + length for s in sums if s + length <= room}
                assert used[start] == max(sums)
                left -= Counter({r.length: r.copies for r in own})
            own_places = {r.length: r.first for r in own}
            assert len(own_places) == len(own)
        last = [r for r in runs if r.sequence == max(used)]
        while all(left[r.length] >= r.copies for r in last):
            left -= Counter({r.length: r.copies for r in last})
        assert not left
