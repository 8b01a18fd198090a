"""Similar names and promoter score intervals against slow versions.  Names and scores are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from sessionmart.jobs import files
from sessionmart.operators.similar import one_edit_apart
from sessionmart.plans.summary import promoter_score_intervals
from sessionmart.schemas import NPS


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_no_similar_pair_is_lost(spark):
    rng = random.Random(6)
    names = {"".join(rng.choice("abé😀 ") for _ in range(rng.randrange(7))) for _ in range(300)} | {"aaaaaaaa", "aaaaaaaaa"}
    df = spark.createDataFrame([(n,) for n in [*names, "ab", None]], "name string")
    want = Counter((a, b) for a in names for b in names if a and a < b and one_edit(a, b))
    assert Counter(map(tuple, one_edit_apart(df, "name").collect())) == want and len(want) > 300


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_names_of_landed_files(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    records = Counter(r.name for r in files.csv_records(spark, data_dir).collect())
    want = Counter((a, b, records[a], records[b]) for a in records for b in records if a and b and a < b and one_edit(a, b))
    assert Counter(map(tuple, files.similar_names(spark, data_dir).collect())) == want


def exact_limits(n, promoters, detractors):
    """The quantiles of the resampled score, from its whole distribution."""
    each, spread = np.array([detractors, n - promoters - detractors, promoters]) / n, np.ones(1)
    for _ in range(n):
        spread = np.convolve(spread, each)
    return [100 * (np.searchsorted(np.cumsum(spread), q - 1e-12) - n) / n for q in (0.025, 0.975)]


def test_promoter_score_intervals(spark):
    months = [(30, 30, 0), (30, 0, 30), (30, 29, 1), (31, 1, 2), (40, 20, 20), (50, 1, 49), (120, 60, 30), (300, 5, 280), (2, 1, 0), (1, 0, 1)]
    rows = []
    for i, (n, promoters, detractors) in enumerate(months):
        scores = [9] * promoters + [3] * detractors + [8] * (n - promoters - detractors)
        rows += [(len(rows) + k, f"2020-{i + 1:02d}-05 10:00:00", s) for k, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id long, created_at string, score short").selectExpr("id", "created_at::timestamp_ntz AS created_at", "score")
    got = promoter_score_intervals(df).orderBy("month").collect()
    for (n, promoters, detractors), r in zip(months, got):
        low, high = exact_limits(n, promoters, detractors)
        assert r.responses == n and -100 <= r.low <= r.high <= 100
        if n >= 30:
            assert max(abs(r.low - low), abs(r.high - high)) <= 0.05 * (high - low) + 60 / n
    assert (got[0].low, got[0].high) == (100, 100)
    assert promoter_score_intervals(spark.createDataFrame([], NPS)).collect() == []
