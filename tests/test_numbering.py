"""Distributed row numbers against a brute-force sort, with a hot group."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from sessionmart.operators.numbering import number_rows, partition_offsets


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(6000):
        # Group 100 holds about a third of the rows; None is a group of its own.
        g = 100 if rng.random() < 0.35 else rng.choice([None, 1, 2, 3, 4, 5, 6, 7])
        rows.append((g, rng.randint(0, 50), f"k{i:05d}"))
    return rows


@pytest.mark.parametrize("batch_rows", [None, "97"])
def test_numbers_match_brute_force_with_hot_group(spark, batch_rows):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if batch_rows:
        spark.conf.set(key, batch_rows)
    try:
        _check_hot_group(spark)
    finally:
        spark.conf.set(key, before)


def _check_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, t int, k string").repartition(7)
    order = [F.col("t").asc(), F.col("k").asc()]
    got = {(r.g, r.k): r.seq for r in number_rows(df, order, ["g"], "seq").collect()}
    want = {}
    groups = {}
    for g, t, k in rows:
        groups.setdefault(g, []).append((t, k))
    for g, members in groups.items():
        for i, (t, k) in enumerate(sorted(members), start=1):
            want[(g, k)] = i
    assert got == want


def test_global_positions_follow_returned_order(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g long, t int, k string")
    numbered = number_rows(df, [F.col("t").desc(), F.col("k").asc()], name="position").collect()
    assert [r.position for r in numbered] == list(range(1, len(rows) + 1))
    keys = [(-r.t, r.k) for r in numbered]
    assert keys == sorted(keys)


def test_partition_offsets_carry_a_group_across_partitions():
    summary = [
        {"part": 0, "rows": 5, "first_key": "a", "last_key": "b", "last_rows": 2},
        {"part": 1, "rows": 4, "first_key": "b", "last_key": "b", "last_rows": 4},
        {"part": 2, "rows": 0, "first_key": None, "last_key": None, "last_rows": 0},
        {"part": 3, "rows": 3, "first_key": "b", "last_key": "c", "last_rows": 1},
        {"part": 4, "rows": 2, "first_key": "d", "last_key": "d", "last_rows": 2},
    ]
    assert partition_offsets(summary) == {1: 2, 3: 6}


def _batches(keys, part, size):
    import pyarrow as pa

    from sessionmart.operators import numbering

    for start in range(0, len(keys), size):
        chunk = keys[start:start + size]
        yield pa.RecordBatch.from_pydict({
            "v": list(range(start, start + len(chunk))),
            numbering._GROUP: chunk,
            numbering._PART: [part] * len(chunk),
        })


def test_batch_functions_carry_groups_across_batches_and_partitions():
    """Many small batches per partition, groups spanning batches and partitions."""
    from sessionmart.operators import numbering

    rng = random.Random(3)
    keys = sorted(rng.choice(["a", "b", "c", "d", "e"]) for _ in range(500))
    cuts = sorted(rng.sample(range(1, 500), 6))
    parts = [keys[i:j] for i, j in zip([0] + cuts, cuts + [500])]

    summary = []
    for part, part_keys in enumerate(parts):
        for row in numbering._summarize(_batches(part_keys, part, 7)):
            summary.extend(row.to_pylist())
    offsets = partition_offsets(summary)

    class Shipped:  # stands in for the broadcast variable
        value = offsets

    number = numbering._numberer(Shipped, ["v"], "seq")
    got = []
    for part, part_keys in enumerate(parts):
        for batch in number(_batches(part_keys, part, 7)):
            got.extend(batch.column("seq").to_pylist())
    want, seen = [], {}
    for k in keys:
        seen[k] = seen.get(k, 0) + 1
        want.append(seen[k])
    assert got == want


def test_numbers_go_beyond_32_bits():
    from sessionmart.operators import numbering

    class Shipped:  # stands in for the broadcast variable
        value = {3: 2 ** 31 + 5}

    number = numbering._numberer(Shipped, ["v"], "seq")
    got = [x for batch in number(_batches(["a", "a", "b"], 3, 7)) for x in batch.column("seq").to_pylist()]
    assert got == [2 ** 31 + 6, 2 ** 31 + 7, 1]
