"""Column functions against plain Python arithmetic and calendars."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from sessionmart.functions.dates import format_timestamp, month_label, text_to_date
from sessionmart.functions.numeric import null_if, round_half_up_ratio, safe_divide


def test_round_half_up_ratio_is_exact(spark):
    pairs = [(p, u) for u in range(0, 401, 7) for p in range(0, u + 1, 3)] + [(23, 40), (1, 8), (5, 0)]
    df = spark.createDataFrame(pairs, "p long, u long")
    got = df.select("p", "u", round_half_up_ratio("p", "u").alias("r")).collect()
    for row in got:
        if row.u == 0:
            assert row.r is None
        else:
            exact = Fraction(row.p, row.u) * 100
            want = int(exact) + (1 if exact - int(exact) >= Fraction(1, 2) else 0)
            assert row.r == want / 100, (row.p, row.u, row.r)


def test_safe_divide_and_null_if(spark):
    df = spark.createDataFrame([(1, 4), (3, 0), (None, 2), (0, 5)], "a int, b int")
    got = [tuple(r) for r in df.select(safe_divide("a", "b"), null_if("a", 0)).collect()]
    assert got == [(0.25, 1), (None, 3), (None, None), (0.0, None)]


def test_text_to_date_rejects_invalid_text(spark):
    texts = ["2023-07-05 00:00:00", "2023-02-30 00:00:00", "2023-13-01 00:00:00", "garbage", "", None,
             "2024-02-29 10:00:00", "1970-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_date("t")).collect()]
    assert got == [dt.date(2023, 7, 5), None, None, None, None, None, dt.date(2024, 2, 29), dt.date(1970, 1, 1)]


def test_month_label_and_text_at_edges(spark):
    stamps = [dt.datetime(2019, 5, 31, 23, 59, 59, 999999), dt.datetime(2019, 6, 1), dt.datetime(1969, 12, 31, 23),
              dt.datetime(2037, 1, 1), None]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    got = [tuple(r) for r in df.select(month_label("ts"), format_timestamp("ts")).collect()]
    assert got == [("2019-05", "2019-05-31 23:59:59"), ("2019-06", "2019-06-01 00:00:00"),
                   ("1969-12", "1969-12-31 23:00:00"), ("2037-01", "2037-01-01 00:00:00"), (None, None)]
