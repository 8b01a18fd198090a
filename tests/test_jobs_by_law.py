"""Jobs whose result plain SQL cannot state, checked against laws and brute force."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sessionmart.jobs import files, prices, streams
from tests.test_csv import parse_fields, record_lines


def newest_good_records(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "name_gender_files.parquet")).collect()
    good = []
    for r in rows:
        parsed = [parse_fields(ln) for ln in record_lines(r.body)]
        if all(len(f) == 2 for f in parsed):
            good.append(((r.fetched_at, r.file_name), [tuple(f) for f in parsed]))
    return sorted(max(good)[1]) if good else []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_full_refresh_and_stream_refresh_keep_newest_good_file(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = newest_good_records(spark, data_dir)
    assert sorted(tuple(r) for r in files.refreshed_names(spark, data_dir).collect()) == want
    assert sorted(tuple(r) for r in streams.streamed_name_refresh(spark, data_dir).collect()) == want


def test_load_time_is_read_once(spark, sf0001):
    start = dt.datetime.now() - dt.timedelta(seconds=1)
    rows = prices.batch_load_times(spark, sf0001).collect()
    end = dt.datetime.now() + dt.timedelta(seconds=1)
    fetch_ids = {r[0] for r in spark.read.parquet(f"{sf0001}/price_fetches.parquet")
                 .select("fetch_id").distinct().collect()}
    assert {r.fetch_id for r in rows} == fetch_ids and len(rows) == len(fetch_ids)
    stamps = {r.loaded_at for r in rows}
    assert len(stamps) == 1 and start <= next(iter(stamps)) <= end


def test_column_default_job(spark, sf0001):
    start = dt.datetime.now() - dt.timedelta(seconds=1)
    rows = prices.default_load_time(spark, sf0001).collect()
    stored = spark.read.parquet(f"{sf0001}/stock_info.parquet").collect()
    assert sorted(tuple(r)[:-1] for r in rows) == sorted(tuple(r)[:-1] for r in stored)
    stamps = {r.created_date for r in rows}
    assert len(stamps) == 1 and start <= next(iter(stamps)) <= dt.datetime.now() + dt.timedelta(seconds=1)
