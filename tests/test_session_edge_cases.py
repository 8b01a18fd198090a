"""Hand-built sessions that pin down the subtle rules of the analytics.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sessionmart.plans import analytics
from sessionmart.schemas import SESSION_TIMESTAMP, SESSION_TRANSACTION, USER_SESSION_CHANNEL


@pytest.fixture(scope="module")
def tables(spark):
    channels = spark.createDataFrame([
        (1, "s1", "Google"), (1, "s2", "Naver"), (1, "s3", "Organic"),
        (2, "s4", "Google"), (2, "s5", "Facebook"), (3, "s6", "Naver"),
        (4, "s7", "Google"), (None, "s8", "Youtube"),
    ], USER_SESSION_CHANNEL)
    timestamps = spark.createDataFrame([
        ("s1", dt.datetime(2019, 5, 31, 23, 59, 59)), ("s2", dt.datetime(2019, 6, 1)),
        ("s4", dt.datetime(2019, 5, 10, 12)), ("s5", dt.datetime(2019, 5, 10, 12)),
        ("s6", dt.datetime(2019, 6, 15, 8)), ("s7", dt.datetime(2019, 5, 20, 9)),
        ("s8", dt.datetime(2019, 6, 20, 10)), ("s9", dt.datetime(2019, 7, 1)),
    ], SESSION_TIMESTAMP)
    transactions = spark.createDataFrame([
        ("s1", False, Decimal("100")), ("s1", True, Decimal("40")), ("s2", False, Decimal("0")),
        ("s3", False, Decimal("999")), ("s4", True, Decimal("50")), ("s7", None, Decimal("30")),
    ], SESSION_TRANSACTION)
    return channels, timestamps, transactions


def test_first_last_channel(tables):
    channels, timestamps, _ = tables
    got = {r.userid: (r.first_channel, r.last_channel)
           for r in analytics.first_last_channel(channels, timestamps).collect()}
    # s3 has no timestamp, so it sorts last; s4 and s5 tie on time and break on sessionid.
    assert got == {1: ("Google", "Organic"), 2: ("Google", "Facebook"), 3: ("Naver", "Naver"),
                   4: ("Google", "Google"), None: ("Youtube", "Youtube")}


def test_gross_revenue_skips_payments_without_timestamp(tables):
    rows = analytics.gross_revenue_by_user(*tables).collect()
    got = [(r.userid, r.gross_revenue) for r in rows]
    assert got == [(1, Decimal("140.00")), (2, Decimal("50.00")), (4, Decimal("30.00")),
                   (3, None), (None, None)]


def test_top_k_positions(tables):
    rows = analytics.top_k_revenue(*tables, k=2).collect()
    assert [(r.userid, r.position) for r in rows] == [(1, 1), (2, 2)]


def test_monthly_channel_revenue(tables):
    got = {(r.yearMonth, r.channel): (r.uniqueUsers, r.paidUsers, r.conversionRate,
                                       r.grossRevenue, r.netRevenue)
           for r in analytics.monthly_channel_revenue(*tables).collect()}
    assert got[("2019-05", "Facebook")] == (1, 0, 0.0, None, Decimal("0.00"))
    assert got[("2019-05", "Google")] == (3, 3, 1.0, Decimal("220.00"), Decimal("100.00"))
    assert got[("2019-06", "Naver")] == (2, 1, 0.5, Decimal("0.00"), Decimal("0.00"))
    assert got[(None, "Organic")] == (1, 0, 0.0, None, Decimal("0.00"))
    assert got[("2019-06", "Youtube")] == (0, 0, None, None, Decimal("0.00"))
    assert len(got) == 5


def test_monthly_active_users(tables):
    channels, timestamps, _ = tables
    got = {r.month: r.mau for r in analytics.monthly_active_users(channels, timestamps).collect()}
    assert got == {"2019-05": 3, "2019-06": 2}


def test_round_half_up_on_exact_fraction(spark):
    from pyspark.sql import functions as F

    from sessionmart.functions.numeric import round_half_up_ratio

    df = spark.createDataFrame([(23, 40), (1, 8), (1, 3), (2, 3), (0, 0), (5, 0), (7, 7)], "p long, u long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("p"), F.col("u"))).collect()]
    assert got == [0.58, 0.13, 0.33, 0.67, None, None, 1.0]


def test_repeated_rows_multiply_revenue(spark, tables):
    channels, timestamps, transactions = tables
    doubled = channels.unionByName(channels.where("sessionid = 's1'"))
    rows = {r.userid: r.gross_revenue
            for r in analytics.gross_revenue_by_user(doubled, timestamps, transactions).collect()}
    assert rows[1] == Decimal("280.00")
