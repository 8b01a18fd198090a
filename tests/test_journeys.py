"""Clean sessions, attribution, retention and reconciliation on generated sessions full of awkward rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sessionmart.jobs import journeys as jobs
from sessionmart.plans import analytics, journeys
from sessionmart.sources.tables import session_tables
from tests.support import assert_same_rows, sql_rows
from tests.test_random_sessions import data_dir  # a fixture


def assert_same_credits(df, folder):
    """As the SQL has them; the equal shares may differ in the last digits, by the order in which they are added."""
    got = {r.channel: tuple(r)[1:] for r in df.collect()}
    want = {r[0]: r[1:] for r in sql_rows(folder, jobs.CHANNEL_ATTRIBUTION_SQL)}
    assert got.keys() == want.keys()
    for channel, (first, last, linear) in want.items():
        assert got[channel][:2] == (first, last)
        assert math.isclose(got[channel][2], linear, rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize("name", ["clean_sessions", "cohort_retention", "revenue_reconciliation"])
def test_matches_sql(spark, data_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("stretch", [1, 3, 100_000])
def test_attribution_does_not_depend_on_the_stretches(spark, data_dir, stretch):
    assert_same_credits(journeys.channel_attribution(jobs.clean_sessions(spark, data_dir), stretch), data_dir)


def test_attribution_of_stored_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same_credits(jobs.channel_attribution(spark, folder), folder)


def test_repeated_rows_change_no_session(spark, data_dir):
    channels, starts, payments = session_tables(spark, data_dir)
    once = journeys.clean_sessions(channels, starts, payments)
    again = journeys.clean_sessions(channels.union(channels), starts.union(starts), payments)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_totals_agree(spark, data_dir):
    tables = session_tables(spark, data_dir)
    revenue = jobs.clean_sessions(spark, data_dir).agg(F.sum("gross_revenue")).first()[0]
    first, last, linear = jobs.channel_attribution(spark, data_dir).agg(
        F.sum("first_touch"), F.sum("last_touch"), F.sum("linear")).first()
    assert first == last == revenue and math.isclose(linear, revenue, rel_tol=1e-12)
    payments, reported = jobs.revenue_reconciliation(spark, data_dir).agg(
        F.sum("payments"), F.sum("reported_amount")).first()
    assert payments == tables[2].count()
    assert reported == analytics.revenue_per_user(*tables).agg(F.sum("gross_revenue")).first()[0]


def test_empty_tables(spark, data_dir):
    empty = [t.limit(0) for t in session_tables(spark, data_dir)]
    sessions = journeys.clean_sessions(*empty)
    assert sessions.count() == journeys.channel_attribution(sessions).count() == 0
    assert journeys.cohort_retention(*empty[:2]).count() == journeys.revenue_reconciliation(*empty).count() == 0
