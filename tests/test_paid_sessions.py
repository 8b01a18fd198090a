"""Sessions and payments joined as they arrive, with restarts.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from sessionmart.streaming.paid_sessions import stream_paid_sessions
from tests.support import bag

START = dt.datetime(2024, 3, 30)
SESSIONS, PAYMENTS = "sessionid string, started_at timestamp", "sessionid string, paid_at timestamp, refunded boolean, amount decimal(18,2)"


def hours(n):
    return dt.timedelta(hours=n)


def settled(sessions, payments):
    """Pairs within a day, and sessions without a payment whose day has passed two days before the latest rows."""
    now = min(max(s[1] for s in sessions if s[1]), max(p[1] for p in payments if p[1])) - hours(48)
    rows = []
    for key, start in sessions:
        if start and start.year > 1970:
            own = [p[1:] for p in payments if p[0] == key is not None and p[1] and start <= p[1] <= start + hours(24)]
            rows += [(key, start, *p) for p in own]
            if not own and start + hours(24) < now:
                rows.append((key, start, None, None, None))
    return rows


def test_pairs_and_unpaid_sessions_with_restarts(spark, scratch):
    rng = random.Random(5)
    sessions = [(rng.choice([None, "hot", *map(str, range(60))]), START + hours(rng.randrange(280))) for _ in range(150)]
    sessions += [("none", None), ("unset", dt.datetime(1970, 1, 1)), sessions[0], sessions[1]]
    payments = [(key, start and start + hours(rng.choice([-1, 0, 5, 24, 25])), rng.choice([None, True, False]), None)
                for key, start in rng.choices(sessions, k=90)] + [("orphan", START, False, None), ("1", None, False, None)]
    seen = [], []
    for day in range(0, 12, 3):
        # Within three days rows come in any order; each start finds what has landed since the last one.
        for rows, schema, name, so_far in ((sessions, SESSIONS, "sessions", seen[0]), (payments, PAYMENTS, "payments", seen[1])):
            part = [r for r in rows if START + hours(24 * day - 24 * (day == 0)) <= max(r[1] or START, START - hours(24)) < START + hours(24 * day + 72)]
            rng.shuffle(part)
            so_far += part
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams = [spark.readStream.schema(s).parquet(f"{scratch}/{n}") for s, n in ((SESSIONS, "sessions"), (PAYMENTS, "payments"))]
        got = stream_paid_sessions(*streams, f"{scratch}/paired", f"{scratch}/checkpoint")
        assert bag(got.collect()) == bag(settled(*seen))
    assert sum(r.paid_at is None for r in got.collect()) > 20
