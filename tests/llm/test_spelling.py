"""Spelling variants against a plain comparison of all pairs of words."""

import random
from collections import Counter

from rillet.llm import spelling


def edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts):
    """``(word, n, n_near, form, form_n, root)`` as the module defines them."""
    near = {w: [v for v in counts if edit_apart(w, v)] for w in counts}
    first = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in first.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def made_up(seed, n):
    """Words of few letters, so that many are near each other."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(n)]
    stems += ["banana" * 9, "banana" * 8 + "banan", "x" + "banana" * 9, "banana" * 5 + "c" + "banana" * 4, "aaaaa", "aaaaaa", "aaaaaaa"]
    return [w for w in stems for _ in range(rng.choice([1, 3, 4, 8, 20, 60]))]


def test_variants_equal_all_pairs(spark):
    words = made_up(1, 400)
    random.Random(2).shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    docs = spark.createDataFrame([*[(t, "x") for t in texts], (None, "x"), ("", "x"), ("ab 12 ÄÖ", None)], "text string, word string")
    found = {tuple(r) for r in spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert found == variants({w: n for w, n in Counter(words).items() if n >= 3})
    assert any(r[3] for r in found)


def test_near_words_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ROWS_AT_ONCE", 50)  # lists go on over several batches
    counts = {w: n for w, n in Counter(made_up(3, 300)).items()}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.n_near, r.near) for r in spelling.near_words(words).collect()}
    for word in counts:
        near = [v for v in counts if edit_apart(word, v)]
        assert found[word] == (len(near), min(near, key=lambda v: (-counts[v], v), default=None))


def test_capitals_and_empty_tables(spark):
    docs = spark.createDataFrame([("ÉTUDE étude Étude",)] * 3, "text string")
    assert {(r.word, r.n) for r in spelling.word_counts(docs).collect()} == {("Étude", 6), ("étude", 3)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_one_edit_on_long_words():
    long = "abcdefghij" * 500
    assert spelling.one_edit(long, long[:2500] + long[2501:]) and spelling.one_edit(long[1:], long)
    assert spelling.one_edit(long, long[:99] + "é" + long[100:])
    assert not spelling.one_edit(long, long) and not spelling.one_edit(long, "é" + long[1:-1] + "é")
