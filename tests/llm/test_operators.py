"""The corpus operators against plain versions of themselves, on small rows
made up for the test: nulls, empty texts, repeated rows and clashing names."""

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import bpe, exact_dedup, licences, mixing, neighbours, quality, repeats, secrets, simhash, toxicity
from rillet.session import ship_package, work_dir

WORDS = "the of and river stone light under over blue green walks house tree song winter summer".split()
SCHEMA = "doc_id long, text string, lang string, source string, dedup string, score string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("abcde") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage = prose(99, 30)
    texts = [prose(i, 60) for i in range(12)] + [None, "", "", " \n ", "One", prose(0, 60).upper(), prose(1, 60) + " end",
                                               passage + " x " + prose(20, 9), prose(21, 9) + " " + passage, "Ünder ÄÖ", "ünder ÄÖ"]
    made = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], "x", "y") for i, t in enumerate(texts)]
    return [*made, made[2], (None, prose(3, 60), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, rows):
    found = exact_dedup.mark_duplicates(docs).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(-1 if i is None else i)
    assert len(found) == len(rows)
    for r in found:
        own = groups[lowered(r.doc.text)]
        assert (r.dedup.keep_id, r.dedup.group_size) == (max(own), len(own))
        assert r.dedup.text_sha256 == hashlib.sha256(lowered(r.doc.text).encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_copies(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = np.array([r.fingerprint for r in found], np.int64).view(np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints) <= simhash.DISTANCE
    while (close != (wider := close @ close)).any():
        close = wider
    for r, own in zip(found, close, strict=True):
        assert r["first"].id == min(found[i].id for i in np.flatnonzero(own) if found[i].id is not None)
    assert simhash.fingerprint(" \t") == 0 and simhash.fingerprint("A b") == simhash.fingerprint("a\nB")
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_repeated_passages(docs, rows):
    found = {(r.id, r.n_words, r.n_removed, r.kept) for r in repeats.kept_words(docs).collect()}
    own = sorted(((1 << 63) - 1 if i is None else i, (t or "").split()) for i, t, *_ in rows)
    first = {}
    for i, words in own:
        for p in range(len(words) - 19):
            first[tuple(words[p:p + 20])] = min(first.get(tuple(words[p:p + 20]), (i, p)), (i, p))
    expected = set()
    for i, words in own:
        gone = set()
        for p in range(len(words) - 19):
            if first[tuple(words[p:p + 20])] < (i, p):
                gone |= set(range(p, p + 20))
        expected.add((None if i == (1 << 63) - 1 else i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert found == expected and any(r[2] for r in found)


def test_a_repeated_id_with_two_texts_repeats_an_earlier_passage(spark):
    passage = prose(7, 25)
    made = [(1, "x y " + passage), (2, "a " + passage), (2, "b " + passage), (3, prose(8, 90_000)), (4, None)]
    found = repeats.kept_words(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.id, r.n_removed, r.kept[:3]) for r in found) == [
        (1, 0, "x y"), (2, 25, "a"), (2, 25, "b"), (3, 0, prose(8, 2)[:3]), (4, 0, "")]


def test_tokens(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = bpe.codec(path)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("ab eaththe   \n\tẞéñ中文🙂's1-=.", k=rng.randint(0, 60)))
        ids = array("I", own.encode(text))
        assert list(ids) == known.encode_ordinary(text) and own.decode(ids) == text.encode()
    assert all(r.decoded == (r.text or "") for r in bpe.encode(docs.withColumn("copy", F.col("text")), path)
               .select("decoded", F.col("doc.copy").alias("text")).collect())


def test_new_words_of_known_tokens():
    """A word not met before costs no more merging where its neighbouring tokens have met; words, long ones too, are split as ever."""
    tiktoken = pytest.importorskip("tiktoken")
    own = bpe.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(6)
    for n in [*range(1, 400), 20_000]:
        text = "".join(rng.choices(["the", "ing", "'s", "'", " ", "  ", "\n", "ion", "q", "é", "7", "."], [9, 9, 1, 1, 3, 1, 1, 9, 1, 1, 1, 1], k=n))
        assert list(array("I", own.encode(text))) == known.encode_ordinary(text)
    own.encode("thingionq" * 20)
    merged, own.edges = own.edges, None
    try:
        assert list(array("I", own.encode("thingionq" * 21))) == known.encode_ordinary("thingionq" * 21)
    finally:
        own.edges = merged


def test_secrets(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015"  # made up for the test, like all credentials here
    texts = [None, "", f'é token = "{key}" end', "PassWord:short1 secret=ab", "AKIA" + "Q7Z2" * 4 + " and AKIAshort", "internationalisationsprozesse " * 3]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "spans long, text string")).collect()
    by_id = {r.doc.spans: [(s.start, secrets.KINDS[s.kind], s.end) for s in r.spans if s.kind < 3] for r in found}
    assert by_id == {0: [], 1: [], 2: [(2, "assign", 43), (11, "hex", 43)], 3: [(0, "assign", 15)], 4: [(0, "access", 20)], 5: []}


def test_mix(spark):
    rng = random.Random(2)
    own = [(i, rng.choice(["a", "b", "c", None]), " ".join(["w"] * rng.randint(0, 40))) for i in range(3000)]
    docs = spark.createDataFrame(own, "doc_id long, source string, text string")
    plan = mixing.mix_plan(docs, "doc_id", "source", mixing.word_count(F.col("text")))
    targets = {r.source: (r.source_size, r.target) for r in plan.collect()}
    sizes = {s: sum(len(t.split()) for _, x, t in own if x == s) for s in ("a", "b", "c", None)}
    assert {s: v[0] for s, v in targets.items()} == sizes
    assert sum(v[1] for v in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    taken = mixing.shards(docs, shard_words=20_000).select("shard", "doc.*").collect()
    for source, (_, target) in targets.items():
        assert sum(len(r.text.split()) for r in taken if r.source == source) == pytest.approx(target, abs=20)
    per_shard = np.bincount([r.shard for r in taken])
    assert len(per_shard) == 8 and per_shard.min() > 0.8 * per_shard.max()
    empty = mixing.mix_sources(docs.where("doc_id < 0"))
    assert empty.columns == docs.columns and empty.count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(400, 16)).tolist(), [0.0] * 16, [float("nan")] * 16, None]
    vectors[7] = vectors[9]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    own = neighbours.usable(frame, "vec_id", "embedding")
    found = neighbours.search(neighbours.encode(own), own.where("vec_id % 20 = 0"), k=5, block=7).collect()
    matrix, hits = np.array(vectors[:400]), 0
    for q in range(0, 400, 20):
        order = [j for j in np.lexsort((np.arange(400), -(matrix * matrix[q]).sum(1))) if j != q][:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(order))
    assert len(found) == 100 and hits >= 95


def test_neighbours_sort_few_vectors(monkeypatch):
    """Vectors that don't reach a query's best are never sorted, nor are the bests of other queries."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 16))
    length = np.sqrt((vectors ** 2).sum(1))
    turned = (vectors / length[:, None]).astype(np.float32) @ neighbours.rotation(16)
    code, fit = np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / 4
    asked, ids, lexsort, lengths = vectors[:1500], np.arange(1500), np.lexsort, []
    monkeypatch.setattr(np, "lexsort", lambda keys: lengths.append(len(keys[0])) or lexsort(keys))
    best = neighbours.Best(ids, 5)
    for start in range(0, 6000, 100):
        rows = tuple(x[start:start + 100] for x in (np.arange(6000), vectors, code, length, fit))
        neighbours.compare(best, ids, asked, asked.astype(np.float32) @ neighbours.rotation(16), rows)
    assert sum(lengths) < 1500 * 6000 / 10


def test_toxicity(spark):
    own = [(i, prose(i, 30) + (" rotten fool" if i % 4 == 0 else ""), "en") for i in range(400)]
    docs = spark.createDataFrame([*own, (400, None, None), (401, "", "xx")], "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 = 0) toxic")
    network, _ = toxicity.learn(docs, labels)
    scores = {r.doc.doc_id: r.score for r in toxicity.score_texts(docs, network).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert 0 <= scores[400] == scores[401] < 0.5


def test_toxicity_limits(spark, monkeypatch):
    """All labelled texts but those learnt from set the limits, also in a rare language."""
    own = [(i, prose(i, 20) + (" rotten fool" if i % 4 == 0 else ""), "xx" if i % 25 < 2 else "en") for i in range(1000)]
    docs = spark.createDataFrame(own, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic")
    network, learnt = toxicity.learn(docs, labels, sample=60)
    monkeypatch.setattr(toxicity, "best_limit", lambda clean, toxic: (int(clean.sum()), int(toxic.sum())))
    rest = [(lang, i % 4 == 0) for i, _, lang in own if i not in set(learnt)]
    assert 0 < len(learnt) < 120
    assert toxicity.find_limits(docs, labels, network, learnt) == {
        lang: (rest.count((lang, False)), rest.count((lang, True))) for lang in ("en", "xx")}


def test_toxicity_limits_leave_texts_in_place(spark, monkeypatch):
    """Texts are scored as they are read, not after a shuffle to their labels."""
    docs = spark.createDataFrame([(i, prose(i, 20), "en") for i in range(40)], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic")
    network, learnt = toxicity.learn(docs, labels, sample=5)
    plans, score = [], toxicity.score_texts

    def watched(texts, *rest):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return score(texts, *rest)

    monkeypatch.setattr(toxicity, "score_texts", watched)
    assert set(toxicity.find_limits(docs, labels, network, learnt)) == {"en"}
    assert len(plans) == 1 and "Join" not in plans[0]


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(0, 24, 1, 1).selectExpr("repeat('x', 1000000 + int(id)) text")
    ship_package(spark)
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    found = [r.size for r in sizes.collect()]
    assert sum(found) > 24_000_000 and max(found) < 8_000_000


def test_best_limit():
    clean, toxic = np.zeros((2, toxicity.STEPS + 1), np.int64)
    clean[[10, 3000]], toxic[[3001, 4000]] = [900, 50], [5, 5]
    assert toxicity.best_limit(clean, toxic) == 3001 / toxicity.STEPS
    assert toxicity.best_limit(clean, toxic // 3) == 0.5


def test_quality(spark):
    own = [(i, prose(i, 40) if i % 5 else "#%" * 60 + str(i), "en") for i in range(600)]
    docs = spark.createDataFrame([*own, (600, None, "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.kept for r in quality.judge(docs, docs.where("doc_id % 5 > 0 and doc_id < 500")).collect()}
    assert sum(found[i] == (i % 5 > 0) for i in range(500, 600)) >= 90 and not found[600]


def test_quality_limits(spark):
    """A language with few trusted texts has a limit of its own; one without any has that of all."""
    own = [(i, prose(i, 40), "en") for i in range(300)] + [(i, prose(i, 40)[::-1], "de") for i in range(300, 340)]
    docs = spark.createDataFrame([*own, (340, prose(340, 40), "fr")], "doc_id long, text string, lang string")
    limits = dict(quality.judge(docs, docs.where("lang != 'fr'")).select("lang", "limit").distinct().collect())
    assert limits["en"] < limits["de"] == limits["fr"]


def test_language_model(spark, monkeypatch):
    """Sums over shards equal the textbook formulas, and chances add up to one."""
    texts = ["a b a b c", "a b c", "b a a", "c", "a d", "d d a b"] * 2 + ["a c b"]
    rows = [(i, i, t) for i, t in enumerate(texts)]
    model, unknown = quality.learn(spark.createDataFrame(rows, "id long, mark long, text string"))
    pairs, words = {}, "a b c d".split()
    for t in texts:
        own = ["<", *t.split(), ">"]
        for p in zip(own, own[1:]):
            pairs[p] = pairs.get(p, 0) + 1

    def cuts(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        rate = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        return [min(k, max(0.1, k - (k + 1) * rate * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3)]

    before = {w: sum(p[1] == w for p in pairs) for w in [*words, ">"]}
    off, off_words = cuts(pairs.values()), cuts(before.values())
    spare = sum(off_words[min(n, 3) - 1] for n in before.values()) / len(pairs) / (len(before) + 1)

    def chance(first, second):
        alone = spare + ((before[second] - off_words[min(before[second], 3) - 1]) / len(pairs) if second in before else 0)
        own = {p: n for p, n in pairs.items() if p[0] == first}
        if not own:
            return alone
        rest, n = sum(off[min(n, 3) - 1] for n in own.values()), own.get((first, second), 0)
        return ((n - off[min(n, 3) - 1] if n else 0) + rest * alone) / sum(own.values())

    assert np.isclose(sum(chance("a", w) for w in [*words, ">", "new"]), 1)
    asked = ["a b c", "c d new a", "new new", "", "d", None, "b"]
    frame = spark.createDataFrame([(i, i, t) for i, t in enumerate(asked)], "id long, mark long, text string")
    for common in (0, 4, 1 << 20):
        monkeypatch.setattr(quality, "COMMON", common)
        found = {r.id: r for r in quality.log_probabilities(frame, model, unknown, 3).collect()}
        for i, t in enumerate(asked):
            own = ["<", *(t or "").split(), ">"]
            assert found[i].size == len(own) - 1
            assert np.isclose(found[i].total, sum(np.log(chance(*p)) for p in zip(own, own[1:])), atol=1e-4)


def test_language_model_gives_disk_back(spark):
    """Chosen texts and counted pairs don't stay on disk beside the model made of them."""
    texts = spark.createDataFrame([(i, i, prose(i, 40)) for i in range(50)], "id long, mark long, text string")
    model, _ = quality.learn(texts, spark.range(40).withColumnRenamed("id", "own"))
    assert model.count() > 40
    for name in ("trusted-texts", "pairs"):
        assert spark.read.parquet(f"{work_dir(spark)}/{name}-*").count() == 0


def test_unknown_word_like_a_common_one(spark):
    """A word adds nothing if its hash only resembles that of an entry that all tasks have."""
    key = int(quality.word_hashes(["new"])[0][1]) ^ 1 << 62
    model = spark.createDataFrame([(key - (key >> 63 << 64), 5.0, 1)], "key long, value double, n long")
    texts = spark.createDataFrame([(1, 1, "new")], "id long, mark long, text string")
    assert [r.total for r in quality.log_probabilities(texts, model, -1.0, 1).collect()] == [-2]


def test_word_hashes(monkeypatch):
    """A word has the same hash wherever it stands, and no other word has it."""
    texts = ["one Two, 3", None, "", " \n", "two..ONE\x0b9 Été", "été one"]
    words = "^ one two , 0 $ ^ $ ^ $ ^ $ ^ two .. one 0 été $ ^ été one $".split()
    for block in (1, 16, 1 << 17):
        monkeypatch.setattr(quality, "BLOCK", block)
        found, sizes = quality.word_hashes(texts)
        assert sizes.tolist() == [6, 2, 2, 2, 7, 4]
        assert len(set(zip(words, found.tolist(), strict=True))) == len(set(words)) == len(set(found.tolist()))


def test_licences(spark):
    own = [(i, prose(i, 12) + "\n" + prose(i + 1, 12), 1) for i in range(200)]
    own += [(200, "x\nReleased under the MIT License.", 1), (201, None, 1), (202, "", 1)]
    found = licences.find_licences(spark.createDataFrame(own, "doc_id long, text string, family int")).collect()
    assert [(r.doc.doc_id, r.paragraph, r.family, r.confirmed) for r in found] == [(200, 1, "MIT", True)]


def test_licence_variants(spark):
    """Notices are found whatever words the other texts use, and variants aren't mixed up."""
    asked = {"Distributed under the terms of the GNU GPL v3": "GPL-3.0", "GNU Lesser General Public License, version 3": "LGPL-3.0",
             "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0", "Released under the ISC License.": "ISC",
             "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED": "unknown"}
    own = [(i, prose(i, 12) + " the terms of this software are distributed under general version") for i in range(200)]
    docs = spark.createDataFrame(own + [(200 + i, t) for i, t in enumerate(asked)], "doc_id long, text string")
    assert {r.text: r.family for r in licences.find_licences(docs).collect()} == asked
