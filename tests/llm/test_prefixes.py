"""The prefix trie of conversations against one built by plain dictionaries.
All turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from rillet.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def trie(paths):
    """The trie's rows for ``(conv_id, turns)``, null roles and texts empty."""
    members, children = defaultdict(list), defaultdict(set)
    paths = [(c, tuple((r or "", t or "") for r, t in turns)) for c, turns in paths]
    for conv, path in paths:
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return Counter((
        min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(c for c, p in paths if p == node)).encode()).hexdigest())
        for node, own in members.items())


def test_trie_equals_dictionaries(spark):
    rng = random.Random(4)
    paths = [(i, [(rng.choice("ua"), rng.choice(["hi", "é", "", "ok then"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for i in range(300)]
    paths += [(i, [("u", "same"), ("a", "again")]) for i in range(1000, 1400)]  # copies that lie in many shards
    paths += [(-5, [("u", "same"), ("a", "again"), ("u", "more")]), (-9, [(None, None), ("", "x")]), (7, [("u", "same")])]
    frame = spark.createDataFrame([*paths, (None, [("u", "lost")])], SCHEMA)
    for shards_of in (1 << 19, 100):
        assert Counter(map(tuple, prefixes.prefix_trie(frame, shards_of).collect())) == trie(paths)


def test_long_conversation_and_empty_table(spark):
    long = [("u", str(i % 7)) for i in range(3000)]
    paths = [(1, long), (2, long[:2000]), (3, [])]
    found = prefixes.prefix_trie(spark.createDataFrame(paths, SCHEMA))
    assert Counter(map(tuple, found.collect())) == trie(paths)
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gather_orders_turns(spark):
    rows = [(1, 2, "a", "z"), (1, None, None, None), (1, 2, "a", "b"), (1, 0, "u", "q"), (1, 0, "u", "q"), (2, 1, "u", None)]
    found = prefixes.gather(spark.createDataFrame(rows, "turns long, turn long, role string, text string"), "turns").collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {
        1: [("", ""), ("u", "q"), ("u", "q"), ("a", "b"), ("a", "z")], 2: [("u", "")]}


def test_double_array_leads_only_where_turns_were_added():
    rng, trie = np.random.default_rng(1), prefixes.DoubleArray()
    states, known = [0], {}
    for _ in range(300):
        parent = states.pop(rng.integers(len(states)))
        turns = rng.choice(400, rng.integers(1, 30), replace=False)
        trie.add(np.full(len(turns), parent), turns)
        slots = trie.walk(np.full(len(turns), parent), turns)
        known |= {(parent, t): s for t, s in zip(turns.tolist(), slots.tolist())}
        states += slots.tolist()
    assert len(set(known.values())) == len(known) and min(known.values()) > 0
    for parent in {p for p, _ in known}:
        assert {t: s for t, s in enumerate(trie.walk(np.full(400, parent), np.arange(400)).tolist()) if s >= 0} == {
            t: s for (p, t), s in known.items() if p == parent}
