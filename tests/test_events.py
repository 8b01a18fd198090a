"""Visits from a stream that arrives in pieces, out of order, with restarts.  All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from sessionmart.plans.events import event_funnel, visits
from sessionmart.schemas import EVENTS
from sessionmart.sinks.workspace import new_workspace
from sessionmart.streaming.visits import stream_visits
from tests.support import bag

START = dt.datetime(2024, 3, 30, 20)


def made_up_events(rng, rows=300):
    kinds = ["view", "click", "purchase", "View", None]
    return [(rng.randrange(rows // 2), rng.choice([None] + [START + dt.timedelta(minutes=5 * rng.randrange(700))] * 20),
             rng.choice([None, 1, 1, 1, 2, 3]), rng.choice(kinds), 0.0, None) for _ in range(rows)]


def slow_visits(events):
    found = []
    for user in {e[2] for e in events} - {None}:
        own = sorted((e[1], e[0]) for e in events if e[2] == user and e[1])
        for ts, event in own:
            if not found or found[-1][0] != user or ts - found[-1][2] >= dt.timedelta(minutes=30):
                found.append([user, ts, ts, set()])
            found[-1][2] = ts
            found[-1][3].add(event)
    return [(*v[:3], len(v[3])) for v in found]


def test_stream_in_any_order_with_restarts(spark, scratch):
    rng = random.Random(8)
    events = made_up_events(rng)
    want = bag(slow_visits(events))
    assert bag(visits(spark.createDataFrame(events, EVENTS)).select("user_id", "visit_start", "visit_end", "events").collect()) == want
    ws = new_workspace(spark, "visits")
    rng.shuffle(events)
    pieces = [events[:100], events[100:180] + events[:40], events[180:181], events[181:]]
    for i, piece in enumerate(pieces):
        spark.createDataFrame(piece, EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        if i != 1:  # two files wait for the next start
            got = stream_visits(spark, f"{scratch}/events", ws.table("visits"), ws.root, f"{scratch}/checkpoint", max_files_per_trigger=1)
            assert bag(got.collect()) == bag(slow_visits(sum(pieces[:i + 1], [])))
    assert bag(got.collect()) == want


def test_funnel_limits(spark):
    at = lambda hours, seconds=0: START + dt.timedelta(hours=hours, seconds=seconds)
    rows = [(1, 0, "view"), (1, 24, "click"), (1, 24, "purchase"),  # a purchase at the time of the click is not later
            (2, 0, "view"), (2, 1, "click"), (2, 24, "purchase"), (2, 30, "view"),
            (3, 0, "click"), (3, 1, "purchase"), (3, 2, "view"), (3, 27, "click")]
    df = spark.createDataFrame([(i, at(h), u, kind, None, None) for i, (u, h, kind) in enumerate(rows)], EVENTS)
    got = {(str(r.day), r.step): r.users for r in event_funnel(df).collect()}
    assert got == {("2024-03-30", 1): 3, ("2024-03-30", 2): 2, ("2024-03-30", 3): 1,
                   ("2024-04-01", 1): 1, ("2024-04-01", 2): 0, ("2024-04-01", 3): 0}
    assert event_funnel(df.limit(0)).collect() == [] == visits(df.limit(0)).collect()
