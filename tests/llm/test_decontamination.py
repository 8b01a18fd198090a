"""Benchmark passages in documents against SQL and a slow search.  Generated texts are made up for the test."""

from __future__ import annotations

import random
import re

import duckdb
import pytest

from sessionmart.llm import decontamination, jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_tables_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    want = con.execute(jobs.BENCHMARK_PASSAGES_SQL).fetchall()
    assert sorted(map(tuple, jobs.benchmark_passages(spark, data_dir).collect())) == sorted(want)
    assert any(r[-1] for r in want) and not all(r[-1] for r in want)


def slow_passages(text, items, window):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text or "")
    hit, found = set(), set()
    for item, body in items:
        own = re.findall(r"[a-z0-9\x80-\U0010ffff]+", body or "")
        for part in [own[i:i + window] for i in range(max(1, len(own) - window + 1))] if own else []:
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found - {None})


def test_few_words_repeated_in_every_order(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "b", "é1"]) + rng.choice([" ", " - ", "\n"]) for _ in range(n))
    items = [(i % 9, text(rng.choice([1, 2, 4, 6, 7, 11, 15]))) for i in range(20)] + [(50, None), (51, "--"), (None, "a a a a a a b")]
    docs = [(i, text(rng.randrange(40))) for i in range(60)] + [(60, None), (61, ""), (None, "a b a"), (62, "a " * 3000)]
    df = spark.createDataFrame([(*d, 0) for d in [*docs, docs[5]]], "doc_id long, text string, n_hit int").repartition(3)
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, items string")
    for window, shingle in ((6, 3), (7, 5), (4, 5)):
        got = decontamination.find_passages(df, benchmark, window=window, shingle=shingle).collect()
        want = [(d, *slow_passages(t, items, window)) for d, t in [*docs, docs[5]]]
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    long_items = [i for i in items if len(str(i[1])) > 25]
    got = decontamination.find_passages(df, benchmark.where("length(text) > 25"), window=8).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((d, *slow_passages(t, long_items, 8))) for d, t in [*docs, docs[5]])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Some words here")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_passages(docs, items).collect()] == [(1, 3, 0, [])]
    assert decontamination.find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
