"""Session jobs against their SQL on small generated tables full of awkward rows.

Every table here is made up for the test: a few users (and anonymous ones),
sessions stored twice or with a mangled key, channels in odd spellings,
timestamps on month boundaries or missing, and payments that are zero,
negative, missing or refunded in all three ways.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from sessionmart.jobs import sessions
from sessionmart.schemas import SESSION_TIMESTAMP, SESSION_TRANSACTION, USER_SESSION_CHANNEL
from tests.support import assert_same_rows

CHANNELS = ["Organic", "Paid Search", "paid search", "Paid Search ", "Email", None, "소셜", "Video\t"]
INSTANTS = [
    dt.datetime(2019, 5, 31, 23, 59, 59, 999999), dt.datetime(2019, 6, 1), dt.datetime(2019, 6, 1),
    dt.datetime(2020, 2, 29, 12), dt.datetime(1970, 1, 1), dt.datetime(2037, 1, 1), None,
]
SKIP = {"source_row_counts"}


def generate(seed: int):
    rng = random.Random(seed)
    ids = [f"{i:032x}" for i in range(40)]
    channels, timestamps, payments = [], [], []
    for sid in ids:
        user = rng.choice([1, 2, 3, 100, 100, 100, None])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):          # exact copies
            channels.append((user, sid, rng.choice(CHANNELS) if rng.random() < 0.2 else CHANNELS[0]))
        if rng.random() < 0.1:                                # same session, other user and channel
            channels.append((rng.choice([1, 2]), sid, rng.choice(CHANNELS)))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):          # no row, one, or a repeat
            timestamps.append((sid, rng.choice(INSTANTS)))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            amount = rng.choice([Decimal("10.00"), Decimal("0.00"), Decimal("-5.25"), None,
                                 Decimal("9999999.99")])
            payments.append((rng.choice([sid, sid, sid.upper(), sid + " "]),
                             rng.choice([True, False, None]), amount))
    timestamps.append(("f" * 32, INSTANTS[0]))                 # timestamp without a session
    payments.append(("e" * 32, False, Decimal("1.00")))        # payment without a session
    return channels, timestamps, payments


@pytest.fixture(scope="module", params=[1, 2, 3])
def data_dir(request, spark):
    channels, timestamps, payments = generate(request.param)
    folder = os.path.join(tempfile.mkdtemp(prefix="sessionmart-random-"), "tables")
    for name, rows, schema in (("user_session_channel", channels, USER_SESSION_CHANNEL),
                               ("session_timestamp", timestamps, SESSION_TIMESTAMP),
                               ("session_transaction", payments, SESSION_TRANSACTION)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _cases():
    for attr in sorted(dir(sessions)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            if hasattr(sessions, name) and name not in SKIP:
                yield name


@pytest.mark.parametrize("name", list(_cases()))
def test_session_job_matches_sql(spark, data_dir, name):
    df = getattr(sessions, name)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(sessions, f"{name.upper()}_SQL"),
                     ordered=name in {"revenue_ranking", "monthly_channels_in_order", "gross_revenue_by_user"})


def test_funnel_properties(spark, data_dir):
    from pyspark.sql import functions as F

    from sessionmart.plans import analytics
    from sessionmart.sources.tables import session_tables

    tables = session_tables(spark, data_dir)
    monthly = analytics.monthly_channel_revenue(*tables)
    assert monthly.where("paidUsers > uniqueUsers").count() == 0
    assert monthly.where("conversionRate < 0 OR conversionRate > 1").count() == 0
    # Revenue adds up the same way per user and per month and channel.
    per_user = analytics.revenue_per_user(*tables).agg(F.sum("gross_revenue")).first()[0]
    per_group = monthly.agg(F.sum("grossRevenue")).first()[0]
    assert per_user == per_group
