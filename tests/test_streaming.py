"""File-stream loads: equal to the batch result, also across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sessionmart.plans import loads
from sessionmart.schemas import NAME_GENDER_FILES
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.prices import stamped_prices
from sessionmart.streaming.name_refresh import stream_full_refresh
from sessionmart.streaming.price_upsert import stream_upsert


def content(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("partition_column", [None, "date"])
def test_stream_upsert_restart_matches_batch(spark, sf001, scratch, partition_column):
    fetches = spark.read.parquet(f"{sf001}/price_fetches.parquet")
    stock = spark.read.parquet(f"{sf001}/stock_info.parquet")
    landing = os.path.join(scratch, "landing")
    ids = sorted(r[0] for r in fetches.select("fetch_id").distinct().collect())
    half = ids[len(ids) // 2]

    ws = new_workspace(spark, "stream_prices")
    table = ws.table("stock_info")
    if partition_column:
        loads.upsert_partitions(spark, stock, table, ws.table_root("stock_info"))
    else:
        loads.full_refresh(spark, stock, table, ws.table_root("stock_info"), schema=stock.schema)
    checkpoint = os.path.join(scratch, "checkpoint")
    # Land the first half, stream it, then land the rest and restart.
    fetches.where(f"fetch_id < {half}").repartition(3).write.parquet(f"{landing}/part1")
    stream_upsert(spark, f"{landing}/*", table, ws.table_root("stock_info"), checkpoint,
                  max_files_per_trigger=1, partition_column=partition_column)
    fetches.where(f"fetch_id >= {half}").repartition(2).write.parquet(f"{landing}/part2")
    result = stream_upsert(spark, f"{landing}/*", table, ws.table_root("stock_info"), checkpoint,
                           max_files_per_trigger=1, partition_column=partition_column)

    batch = new_workspace(spark, "batch_prices")
    loads.full_refresh(spark, stock, batch.table("t"), batch.table_root("t"), schema=stock.schema)
    want = loads.incremental_upsert(spark, stamped_prices(fetches), batch.table("t"), batch.table_root("t"))
    assert content(result.select(*want.columns)) == content(want)


# Made-up landed files arriving out of order, one malformed.
FILES = [
    ("new.csv", dt.datetime(2021, 3, 1), "name,gender\nNew,F\n"),
    ("bad.csv", dt.datetime(2021, 4, 1), "name,gender\nBad,F,2019\n"),
    ("old.csv", dt.datetime(2021, 1, 1), "name,gender\nOld,M\n"),
]


def test_stream_full_refresh_keeps_newest_good_file(spark, scratch):
    ws = new_workspace(spark, "stream_names")
    landing = os.path.join(scratch, "files")
    checkpoint = os.path.join(scratch, "checkpoint")
    args = (ws.table("name_gender"), ws.table("quarantine"), ws.table("applied"), ws.root, checkpoint)
    for i, row in enumerate(FILES):
        spark.createDataFrame([row], NAME_GENDER_FILES).write.parquet(f"{landing}/batch{i}")
        result = stream_full_refresh(spark, f"{landing}/*", *args)
    assert content(result) == [("New", "F")]
    stream_full_refresh(spark, f"{landing}/*", *args)  # restart with nothing new
    assert content(spark.table(ws.table("name_gender"))) == [("New", "F")]
    assert [r.file_name for r in spark.table(ws.table("quarantine")).collect()] == ["bad.csv"]
