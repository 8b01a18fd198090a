"""Moving periods, stored summaries of users and the Markov chain of channels.  All generated rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionmart.jobs import journeys as jobs
from sessionmart.plans import activity
from sessionmart.plans.journeys import clean_sessions
from sessionmart.plans.markov import markov_attribution
from sessionmart.schemas import SESSION_TIMESTAMP, SESSION_TRANSACTION, USER_SESSION_CHANNEL
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.tables import session_tables
from tests.support import assert_same_rows, bag
from tests.test_random_sessions import data_dir  # a fixture


def test_rolling_users_of_generated_sessions(spark, data_dir):
    assert_same_rows(jobs.rolling_active_users(spark, data_dir), data_dir, jobs.ROLLING_ACTIVE_USERS_SQL)


def test_a_lone_session_counts_for_thirty_days(spark):
    channels = spark.createDataFrame([(7, "a", None), (None, "b", None)], USER_SESSION_CHANNEL)
    starts = spark.createDataFrame([("a", dt.datetime(1970, 1, 1)), ("b", dt.datetime(1990, 1, 1)), ("a", None)], SESSION_TIMESTAMP)
    got = activity.rolling_active_users(channels, starts).orderBy("day").collect()
    assert [tuple(r) for r in got] == [(dt.date(1970, 1, 1) + dt.timedelta(i), 1) for i in range(30)]


def test_stored_summaries_merge_to_nearly_exact_counts(spark, sf001):
    channels, starts, _ = session_tables(spark, sf001)
    ws = new_workspace(spark, "sketches")
    args = (ws.table("daily_users"), ws.table_root("daily_users"))
    once = bag(activity.yearly_users(activity.refresh_daily_sketches(spark, channels, starts, *args)).collect())
    part = activity.refresh_daily_sketches(spark, channels.union(channels.limit(99)), starts, *args, "2021-01-01", "2021-12-31")
    assert bag(activity.yearly_users(part).collect()) == once
    joined = channels.join(starts, "sessionid").where("userid IS NOT NULL AND ts IS NOT NULL").withColumn("year", F.year("ts"))
    exact = {(r.year, "channel", r.channel): r.users for r in joined.groupBy("year", "channel").agg(F.countDistinct("userid").alias("users")).collect()}
    exact |= {(r.year, "all", None): r.users for r in joined.groupBy("year").agg(F.countDistinct("userid").alias("users")).collect()}
    got = {(year, scope, channel): users for year, scope, channel, users in once}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.03 * n for k, n in exact.items())


def slow_removal_effects(sessions, least_share):
    """The chain solved by repeated steps, from paths written out session by session."""
    counts = {}
    for s in sessions:
        counts[s.channel] = counts.get(s.channel, 0) + 1
    name = lambda c: ("channel", c) if counts[c] >= least_share * len(sessions) else ("channel", "other")
    moves, state, last = {}, {}, None
    order = sorted(sessions, key=lambda s: (str(s.userid) if s.userid is not None else "x" + s.sessionid, s.started_at is None,
                                            s.started_at or dt.datetime.min, s.sessionid))
    for s, after in zip(order, [*order[1:], None]):
        journey = lambda x: x and (x.userid, x.sessionid if x.userid is None else None)
        path = [("start",)] if last is None else [last]
        path.append(name(s.channel))
        last = name(s.channel)
        if s.payments or journey(after) != journey(s):
            path.append(("paid",) if s.payments else ("lost",))
            last = None
        for a, b in zip(path, path[1:]):
            moves.setdefault(a, {}).setdefault(b, 0)
            moves[a][b] += 1

    def chance(without=None):
        at, paid = {("start",): 1.0}, 0.0
        for _ in range(3000):
            then = {}
            for a, share in at.items():
                for b, n in moves[a].items():
                    p = share * n / sum(moves[a].values())
                    if b == ("paid",):
                        paid += p
                    elif b not in (("lost",), without):
                        then[b] = then.get(b, 0) + p
            at = then
        return paid

    whole = chance()
    return {c[1]: 1 - chance(c) / whole for c in moves if c != ("start",)}


@pytest.mark.parametrize("least_share", [0.01, 0.2])
def test_markov_attribution(spark, data_dir, least_share):
    sessions = clean_sessions(*session_tables(spark, data_dir)).cache()
    rows = sessions.collect()
    got = {r.channel: r for r in markov_attribution(sessions, least_share).collect()}
    want = slow_removal_effects(rows, least_share)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[c].removal_effect, e, abs_tol=1e-9) for c, e in want.items())
    total = float(sum(r.gross_revenue or 0 for r in rows))
    assert math.isclose(sum(r.revenue for r in got.values()), total, rel_tol=1e-9) and np.isfinite(total)


def test_markov_attribution_without_payments(spark):
    channels = spark.createDataFrame([(1, "a", "x"), (1, "b", None)], USER_SESSION_CHANNEL)
    none = spark.createDataFrame([], SESSION_TIMESTAMP), spark.createDataFrame([], SESSION_TRANSACTION)
    got = markov_attribution(clean_sessions(channels, *none))
    assert sorted(map(tuple, got.collect()), key=str) == [("x", 0.0, 0.0), (None, 0.0, 0.0)]
    assert markov_attribution(clean_sessions(channels.limit(0), *none)).collect() == []
