"""Near-duplicate texts, vectors and passages against brute force.  All rows are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sessionmart.llm import embeddings, passages, simhash
from sessionmart.llm.graph import connected_components


def groups(n, linked):
    """The smallest position reachable from each of ``n`` positions."""
    found = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_fingerprints(spark):
    rng = random.Random(1)
    texts = ["", " \n", "One", "a b", "É À b c\x0bd e", "a\xa0b c d e f"] + [
        " ".join(rng.choices("The quick brown Fox jumps over lazy dogs".split(), k=n)) for n in range(3, 60)]
    assert [simhash.fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_linked_fingerprints_with_crowded_tiles(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (15, 40), dtype=np.uint64))
    prints = np.unique(np.concatenate([base, *np.bitwise_xor.accumulate(flips, axis=0) ^ base]))
    linked = [(i, j) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4)]
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    for tile_rows in (3, 20_000):
        links = simhash.similar_fingerprints(df, tile_rows=tile_rows).collect()
        place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
        assert groups(len(prints), [(place[r.a], place[r.b]) for r in links]) == groups(len(prints), linked)


def test_documents_with_odd_rows(spark):
    rows = [(5, "a b c d e"), (3, "A b  c d E"), (None, "a b c d e"), (9, None), (7, ""), (8, "x y"), (8, "x y")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = sorted((str(r.doc_id), r.component) for r in simhash.near_duplicates(df).collect())
    assert got == [("3", 3), ("5", 3), ("7", 7), ("8", 8), ("8", 8), ("9", 7), ("None", 3)]
    kept = simhash.one_of_each_group(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert simhash.one_of_each_group(df.limit(0)).collect() == []


def test_one_document_of_each_group_stays_whatever_the_keys(spark):
    other = "one two three four five six seven"
    rows = [(1, "a b c d e"), (1, other), (1, "A b c d e"), (None, other), (None, "nothing else is like this one"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((str(r.doc_id), str(r.text)) for r in simhash.one_of_each_group(df).collect())
    assert [k for k, _ in kept] == ["1", "1", "None", "None"]
    assert {t.lower() for _, t in kept} == {"a b c d e", other, "nothing else is like this one", "none"}


def test_small_distances(spark):
    prints = [0, 1, 3, 1 << 40, (1 << 40) | 7]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for distance, want in ((0, [0, 1, 2, 3, 4]), (1, [0, 0, 0, 0, 4]), (2, [0, 0, 0, 0, 0])):
        links = simhash.similar_fingerprints(df, distance=distance).collect()
        assert groups(5, [(prints.index(r.a), prints.index(r.b)) for r in links]) == want


def test_component_around_a_hub(spark):
    links = spark.range(1, 5000).select(F.lit(0).alias("a"), F.col("id").alias("b")).union(
        spark.range(6000, 6050).select("id", F.col("id") + 1)).union(spark.createDataFrame([(9, None), (8, 8)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 5000)} | {i: 6000 for i in range(6001, 6051)}


def test_vectors(spark):
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2, None):
        for _ in range(12):
            centre = rng.normal(size=16)
            rows += [(label, (centre + rng.normal(scale=s, size=16)).tolist()) for s in (0, 0, 0.1, 0.3, 0.35, 2)]
    rows += [(1, None), (1, [0.0] * 16), (1, [float("nan")] + [1.0] * 15), (1, [float("inf")] + [1.0] * 15),
             (2, [None] + [1.0] * 15), (2, []), (1, [1.0, 2.0]), (1, [2.0, 4.0])]
    rows.append(rows[0])
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if label and v and None not in v and np.isfinite(v).all()
            and any(v) else None for label, v in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if unit[i] is not None and unit[j] is not None
              and rows[i][0] == rows[j][0] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93]
    assert len(linked) > 60
    degree = np.bincount(np.array(linked).ravel(), minlength=len(rows)).tolist()
    df = spark.createDataFrame([(i, v, label, "x") for i, (label, v) in enumerate(rows)],
                               "vec_id long, embedding array<double>, label int, links string")
    for tile_rows in (5, 8192):
        got = {r.vec_id: (r.n_links, r.component) for r in
               embeddings.near_duplicate_vectors(df, tile_rows=tile_rows).collect()}
        assert got == dict(enumerate(zip(degree, groups(len(rows), linked))))
    assert embeddings.near_duplicate_vectors(df.limit(0)).collect() == []


def test_sentences_join_to_the_text():
    for text in ("", "One. Two!  Three?\nfour\n\n five... \"Six.\" 7.5 end", "\n\n", "...", "a.b.c", " x. "):
        assert "".join(passages.sentences(text)) == text


def test_repeated_passages_stay_once(spark):
    shared = "This made up sentence stands in many texts. So does the one that follows it. And a third one ends it. "
    rows = [(4, f"Own words first. {shared}Own words last."), (2, f"Another start here {shared}"), (3, shared), (9, None),
            (1, "No. No. No. Nothing repeats in this text, and it stays as it is."), (None, shared), (6, "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed_sentences string")
    got = {r.doc_id: (r.text, r.removed_sentences) for r in passages.without_repeated_passages(df).collect()}
    assert got[2] == (rows[1][1], 0) and got[None] == (shared, 0) and got[9] == (None, 0) and got[6] == ("", 0)
    assert got[1] == (rows[4][1], 0)
    # In text 2 the first sentence begins differently, so text 3 is the first to have it as it stands.
    assert got[3] == (shared[:44], 2) and got[4] == ("Own words first. Own words last.", 3)
    assert passages.without_repeated_passages(df.limit(0)).collect() == []


def test_passages_of_different_texts_with_one_key(spark):
    shared = "This made up sentence stands in several texts. So does the one that follows it. "
    own = "Nobody else has written this sentence. Nor has anybody written that one."
    rows = [(1, shared), (2, shared + own), (2, own + " " + own.upper()), (2, own.lower())]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r.text for r in passages.without_repeated_passages(df).collect())
    assert sum(t.count("Nobody") for t in got) == 1 and own.lower() in got and shared in got
    assert sum(own.upper() in t for t in got) == 1
