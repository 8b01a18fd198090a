"""Session tables stored bucketed by sessionid: same results, no session shuffles."""

from __future__ import annotations

import pytest

from sessionmart.plans import analytics
from sessionmart.sinks.tables import store_bucketed
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.tables import SESSION_TABLES, catalog_session_tables, session_tables


@pytest.fixture(scope="module")
def bucketed(spark, sf0001):
    ws = new_workspace(spark, "bucketed")
    for name, df in zip(SESSION_TABLES, session_tables(spark, sf0001)):
        store_bucketed(df, ws.table(name), f"{ws.root}/{name}", buckets=4)
    return catalog_session_tables(spark, ws.database)


@pytest.mark.parametrize("query", [analytics.monthly_channel_revenue, analytics.revenue_per_user])
def test_same_rows_without_session_shuffles(spark, sf0001, bucketed, query):
    plain = sorted(map(tuple, query(*session_tables(spark, sf0001)).collect()), key=repr)
    df = query(*bucketed)
    assert sorted(map(tuple, df.collect()), key=repr) == plain
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(sessionid" not in plan


def test_first_last_channel_without_session_shuffles(spark, sf0001, bucketed):
    channels, timestamps, _ = bucketed
    df = analytics.first_last_channel(channels, timestamps)
    plain = analytics.first_last_channel(*session_tables(spark, sf0001)[:2])
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert "Exchange hashpartitioning(sessionid" not in df._jdf.queryExecution().executedPlan().toString()
