"""Agreed channel names and the chance of a user's return.  All generated rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sessionmart.jobs import journeys as jobs
from sessionmart.plans.channels import channel_names
from sessionmart.plans.propensity import return_propensity
from sessionmart.schemas import SESSION_TIMESTAMP, USER_SESSION_CHANNEL
from sessionmart.sources.tables import session_tables

CUTOFF = dt.date(2024, 12, 1)


def test_spellings_agree(spark):
    stored = ["Paid Search"] * 3 + ["paid search ", "PAID 　SEARCH", "\tPaid  Search\n"] + ["e-mail", "Email", "email", "", " ", None]
    rows = [(1, f"s{i}", c) for i, c in enumerate(stored)]
    got = {r.channel: (r.agreed_name, r.sessions) for r in channel_names(spark.createDataFrame(rows * 2, USER_SESSION_CHANNEL)).collect()}
    assert got == {"Paid Search": ("Paid Search", 3), "paid search ": ("Paid Search", 1), "PAID 　SEARCH": ("Paid Search", 1),
                   "\tPaid  Search\n": ("Paid Search", 1), "e-mail": ("e-mail", 1), "Email": ("Email", 1), "email": ("Email", 1),
                   "": ("", 1), " ": ("", 1)}


def outcome(spark, data_dir):
    """Users seen before the cutoff, and whether they came back."""
    channels, starts, _ = session_tables(spark, data_dir)
    end = CUTOFF + dt.timedelta(30)
    seen = channels.join(starts, "sessionid").where("userid IS NOT NULL AND ts IS NOT NULL").groupBy("userid").agg(
        F.max(F.col("ts") < F.lit(CUTOFF)).alias("before"),
        F.max((F.col("ts") >= F.lit(CUTOFF)) & (F.col("ts") < F.lit(end))).alias("back"))
    return {r.userid: r.back for r in seen.where("before").collect()}


def test_scores_tell_who_comes_back(spark, sf001):
    back = outcome(spark, sf001)
    got = {r.userid: r.score for r in jobs.return_propensity(spark, sf001).collect()}
    assert got.keys() == back.keys() and sum(back.values()) >= 100
    yes, no = [got[u] for u in got if back[u]], [got[u] for u in got if not back[u]]
    ranked = sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)
    assert ranked >= 0.72
    assert abs(sum(got.values()) / len(got) - len(yes) / len(got)) < 0.04


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_and_repeated_rows_change_no_score(spark, folder):
    channels, starts, _ = session_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    want = sorted(return_propensity(channels, starts, CUTOFF).collect())
    past = starts.where(F.col("ts") < F.lit(CUTOFF))
    assert sorted(return_propensity(channels.union(channels), past.union(past), CUTOFF).collect()) == want


def slow_scores(days_of, periods):
    """The same shares, counted user by user."""
    level = lambda n: int(3 * math.log2(1 + n))
    cells, now = defaultdict(list), {}
    for ago in range(periods + 1):
        at = CUTOFF - dt.timedelta(30 * ago)
        for user, days in days_of.items():
            ages = [(at - d).days for d in days]
            ever, lately = sum(a > 0 for a in ages), sum(0 < a <= 365 for a in ages)
            if ever and ago:
                cells[level(ever), level(lately)].append(any(-30 < a <= 0 for a in ages))
            elif ever:
                now[user] = level(ever), level(lately)
    every = [x for c in cells.values() for x in c]
    of_all = (sum(every) + 1) / (len(every) + 2)
    lean = lambda found, wider: (sum(found) + 20 * wider) / (len(found) + 20)
    return {u: lean(cells.get(c, []), lean([x for k, v in cells.items() if k[0] == c[0] for x in v], of_all)) for u, c in now.items()}


def test_scores_are_shares_of_users_in_the_same_position(spark):
    days_of = {u: {CUTOFF - dt.timedelta((u * 37 + i * (u % 7 + 3) * 11) % 900 - 20) for i in range(u % 12 + 1)} for u in range(60)}
    rows = [(u, f"{u}/{d}", d) for u, days in days_of.items() for d in days]
    channels = spark.createDataFrame([(u, s, None) for u, s, _ in rows] + [(None, "x", None)], USER_SESSION_CHANNEL)
    starts = spark.createDataFrame([(s, dt.datetime.combine(d, dt.time(23, 59))) for _, s, d in rows] + [("x", None)], SESSION_TIMESTAMP)
    got = {r.userid: r.score for r in return_propensity(channels, starts, CUTOFF).collect()}
    assert got == pytest.approx(slow_scores(days_of, 12))
    alone = return_propensity(channels, starts.where("sessionid = '1/x'"), CUTOFF)
    assert alone.collect() == []
