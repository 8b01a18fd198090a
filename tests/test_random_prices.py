"""Price jobs against their SQL on small generated tables with many version ties.

All rows are made up for the test: batches that share a load time, null load
times, prices and volumes that tie or are null, invalid date text, and
stored rows that repeat or conflict.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from sessionmart.jobs import prices
from sessionmart.schemas import PRICE_FETCHES, STOCK_INFO
from tests.support import assert_same_rows

DATES = ["2023-07-03 00:00:00", "2023-07-04 00:00:00", "2023-07-05 00:00:00", "2023-02-30 00:00:00"]
STAMPS = [dt.datetime(2023, 7, 5, 10), dt.datetime(2023, 7, 6, 10), None]


def generate(seed: int):
    rng = random.Random(seed)
    def value():
        return rng.choice([1.0, 2.0, 2.0, None])  # few values, so that versions tie
    fetches = []
    for fetch_id in range(12):
        symbol = rng.choice(["AAAA", "BBBB"])
        stamp = rng.choice(STAMPS)
        for date in rng.sample(DATES, 3):
            row = (symbol, date, value(), value(), value(), value(), rng.choice([5, 7, None]), stamp, fetch_id)
            fetches += [row] * rng.choice([1, 1, 2])
    stored = []
    for _ in range(10):
        row = (rng.choice(["AAAA", "BBBB", "CCCC"]), dt.date(2023, 7, rng.choice([3, 4, 6])),
               value(), value(), value(), value(), rng.choice([5, None]), rng.choice(STAMPS))
        stored += [row] * rng.choice([1, 2])
    return fetches, stored


@pytest.fixture(scope="module", params=[4, 5, 6])
def data_dir(request, spark):
    fetches, stored = generate(request.param)
    folder = os.path.join(tempfile.mkdtemp(prefix="sessionmart-prices-"), "tables")
    spark.createDataFrame(fetches, PRICE_FETCHES).coalesce(1).write.parquet(f"{folder}/price_fetches.parquet")
    spark.createDataFrame(stored, STOCK_INFO).coalesce(1).write.parquet(f"{folder}/stock_info.parquet")
    return folder


def _cases():
    for attr in sorted(dir(prices)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            if hasattr(prices, name):
                yield name


@pytest.mark.parametrize("name", list(_cases()))
def test_price_job_matches_sql(spark, data_dir, name):
    assert_same_rows(getattr(prices, name)(spark, data_dir), data_dir, getattr(prices, f"{name.upper()}_SQL"))
