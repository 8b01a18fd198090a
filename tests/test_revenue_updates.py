"""The revenue report kept up to date by loads equals the one over all rows that have arrived.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessionmart.plans.analytics import monthly_channel_revenue
from sessionmart.plans.revenue_updates import TABLES, apply_load, revenue_difference
from sessionmart.sinks.workspace import new_workspace
from tests.support import bag


def made_up_rows(rng):
    sessions = [f"s{i}" for i in range(30)] + ["hot"] * 20
    channels = [(rng.choice([None, 1, 2, 3, 100]), rng.choice(sessions), rng.choice([None, "a", "A", "b"])) for _ in range(90)]
    starts = [(rng.choice(sessions), rng.choice([None, dt.datetime(2024, rng.randrange(1, 5), 28, 23)])) for _ in range(60)]
    paid = [(rng.choice(sessions), rng.choice([None, True, False]), rng.choice([None, Decimal("0.00"), Decimal("7.25"), Decimal("-2.00")]))
            for _ in range(60)]
    return channels, starts, paid


@pytest.mark.parametrize("seed", range(2))
def test_any_split_into_loads_gives_the_full_report(spark, seed):
    rng = random.Random(seed)
    rows, loads = made_up_rows(rng), 4
    part = [[rng.randrange(loads) for _ in table] for table in rows]
    ws = new_workspace(spark, "revenue_updates")
    table, root = ws.table("revenue"), ws.table_root("revenue")
    frames = lambda keep: [spark.createDataFrame([r for r, p in zip(table, parts) if keep(p)], schema)
                           for table, parts, schema in zip(rows, part, TABLES)]
    for load in range(loads):
        got = apply_load(spark, f"load {load}", *frames(lambda p: p == load), table, root).collect()
        want = monthly_channel_revenue(*frames(lambda p: p <= load)).collect()
        assert bag(got) == bag(want)
    again = apply_load(spark, "load 1", *frames(lambda p: True), table, root)
    assert bag(again.collect()) == bag(got)


def test_failed_load_and_load_without_rows(spark):
    ws = new_workspace(spark, "revenue_updates")
    table, root = ws.table("revenue"), ws.table_root("revenue")
    none = [spark.createDataFrame([], schema) for schema in TABLES]
    channels = spark.createDataFrame([(1, "s", "a")], TABLES[0])
    assert apply_load(spark, "empty", *none, table, root).collect() == []
    first = apply_load(spark, "first", channels, *none[1:], table, root).collect()
    assert [tuple(r) for r in first] == [(None, "a", 1, 0, 0.0, None, Decimal("0.00"))]
    broken = none[1].unionByName(spark.range(1).select(F.lit("s").alias("sessionid"), F.expr("raise_error('lost file')").cast("timestamp_ntz").alias("ts")))
    with pytest.raises(Exception, match="lost file"):
        apply_load(spark, "second", channels, broken, none[2], table, root)
    assert spark.table(table).collect() == first
    start = spark.createDataFrame([("s", dt.datetime(2024, 5, 6))], TABLES[1])
    moved = apply_load(spark, "second", none[0], start, none[2], table, root).collect()
    assert [tuple(r)[:3] for r in moved] == [("2024-05", "a", 1)]


def test_rows_are_dealt_out_by_session_only_when_they_arrive(spark):
    ws = new_workspace(spark, "revenue_updates")
    table, root = ws.table("revenue"), ws.table_root("revenue")
    starts = spark.createDataFrame([("s", dt.datetime(2024, 5, 6)), ("t", None)], TABLES[1])
    paid = spark.createDataFrame([("s", False, Decimal("2.00"))], TABLES[2])
    for load in ("first", "second"):
        channels = spark.createDataFrame([(1, "s", "a")] * 50 + [(2, None, "a")], TABLES[0])
        got = apply_load(spark, load, channels, starts.limit(0) if load == "second" else starts, paid, table, root, buckets=4)
    # 100 copies of the session, each with both payments.
    assert bag(got.collect()) == bag([("2024-05", "a", 1, 1, 1.0, Decimal(400), Decimal(400)), (None, "a", 1, 0, 0.0, None, Decimal(0))])

    arrived = spark.table(f"{table}_channels")
    assert sorted(r[0] for r in arrived.where("sessionid = 's'").select("channel_rows").collect()) == [50, 50]
    first, second = [r[0] for r in arrived.groupBy("load").count().select("load").collect()]
    plan = revenue_difference(spark, second, [first], table)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(" in plan and "Exchange hashpartitioning(sessionid" not in plan
