"""The prefix trie against a slow one.  The conversations are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from sessionmart.llm import prefixes


def slow_trie(conversations):
    """(smallest member, depth, parent's, members, children, leaves below, characters saved below) of each node, and the ends."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    nodes = {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items()}
    return nodes, {(c, min(members[tuple(t)]), len(t)) for c, t in conversations.items()}


def test_trie_with_long_chains_and_many_children(spark):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant"]), "é" * rng.randrange(3))
    long = [turn() for _ in range(90)]
    conversations = {i: [turn() for _ in range(rng.randrange(1, 8))] for i in range(60)}
    conversations |= {100 + i: long[:rng.randrange(90)] + [turn()] * rng.randrange(1, 40) for i in range(12)}
    conversations |= {200: long, 201: long, 202: long[:50]} | {300 + i: [("user", f"{i}")] for i in range(50)}
    rows = [(c, None if i == 0 else i, r if r != "user" or i % 2 else r, t or None, 7)
            for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "no id", 7)], "conv_id long, turn int, role string, text string, depth int")
    empty = spark.createDataFrame([(50,), (400,), (-3,), (None,)], "conv_id long")
    for stretch, named in ((1000, None), (4, empty)):
        trie, ends = prefixes.prefix_trie(df, named, stretch=stretch)
        want = slow_trie(conversations | ({400: [], -3: []} if named else {}))
        assert sorted(map(str, map(tuple, trie.collect()))) == sorted(map(str, want[0]))
        assert sorted(map(tuple, ends.collect())) == sorted(want[1])


def test_empty_table_and_ties(spark):
    df = spark.createDataFrame([(1, 1, "b", "x"), (1, 1, "a", "x"), (2, 1, "a", "x"), (2, 2, "b", "x"), (2, 2, "b", "x")],
                               "conv_id long, turn long, role string, text string")
    trie, _ = prefixes.prefix_trie(df)
    assert sorted(map(tuple, trie.drop("parent").collect())) == [
        (1, 0, 2, 1, 1, 2), (1, 1, 2, 1, 1, 2), (1, 2, 2, 1, 1, 1), (2, 3, 1, 0, 1, 0)]
    trie, ends = prefixes.prefix_trie(df.limit(0))
    assert trie.collect() == ends.collect() == []
