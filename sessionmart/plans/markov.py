"""Attribution by what would be lost: journeys as a Markov chain over channels.

Spark counts how often one channel follows another.  Channels with few
sessions are merged, so the chain has about a hundred states however large the
tables are, and solving it is a small system of linear equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.operators.numbering import number_rows

OTHER = "other"
START = -1


def removal_effects(starts: np.ndarray, steps: np.ndarray, paid: np.ndarray, visits: np.ndarray) -> np.ndarray:
    """For each state, the share of the chance to be paid that is lost when every arrival there ends the journey.

    ``starts`` counts journeys by first state, ``steps`` moves between
    states, ``paid`` journeys that end in payment, and ``visits`` all stays.
    """
    def chance(without: int | None = None) -> float:
        moves = steps / visits[:, None]
        begin = starts / starts.sum()
        if without is not None:
            moves[:, without] = begin[without] = 0
        return float(begin @ np.linalg.solve(np.eye(len(visits)) - moves, paid / visits))

    whole = chance()
    return np.array([1 - chance(c) / whole if whole > 0 else 0.0 for c in range(len(visits))])


def markov_attribution(sessions: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Per channel, its ``removal_effect`` and its part of the gross ``revenue``, in proportion to the effects.

    ``sessions`` are rows of ``clean_sessions``.  A user's sessions are a
    journey from oldest to newest, untimed ones last; an anonymous session is
    one of its own.  A journey is cut after each session with a payment, and
    what is left over at its end is lost.  Channels with less than
    ``least_share`` of all sessions count together as ``other``.
    """
    spark = sessions.sparkSession
    total = sessions.agg(F.count("*").alias("sessions"), F.sum("gross_revenue").alias("gross")).first()
    # At most 1 / least_share channels
    own = [r[0] for r in sessions.groupBy("channel").count().where(F.col("count") >= least_share * total["sessions"])
           .select("channel").collect()]
    names = sorted({OTHER, *own} - {None}) + [None] * (None in own)
    place = F.array_position(F.array(*[F.lit(n) for n in names if n is not None]), F.col("channel")) - 1
    unnamed = names.index(None if None in own else OTHER)
    state = F.when(F.col("channel").isNull(), unnamed).when(place < 0, names.index(OTHER)).otherwise(place).cast("int")

    journey = F.coalesce(F.concat(F.lit("user "), F.col("userid")), F.concat(F.lit("session "), F.col("sessionid")))
    rows = sessions.select(journey.alias("journey"), "sessionid", "started_at", state.alias("state"), (F.col("payments") > 0).alias("paid"))
    rows = number_rows(rows, [F.col("started_at").asc_nulls_last(), F.col("sessionid").asc()], ["journey"], "step")
    before = rows.select("journey", (F.col("step") + 1).alias("step"), F.when(~F.col("paid"), F.col("state")).alias("before"))
    moves = (rows.join(before, ["journey", "step"], "left").groupBy(F.coalesce("before", F.lit(START)).alias("before"), "state")
             .agg(F.count("*").alias("n"), F.count_if("paid").alias("paid")).collect())

    starts, steps, paid, visits = np.zeros(len(names)), np.zeros((len(names),) * 2), np.zeros(len(names)), np.zeros(len(names))
    for r in moves:
        paid[r["state"]] += r["paid"]
        visits[r["state"]] += r["n"]
        if r["before"] == START:
            starts[r["state"]] += r["n"]
        else:
            steps[r["before"], r["state"]] += r["n"]
    seen = np.flatnonzero(visits)
    effects = removal_effects(starts[seen], steps[np.ix_(seen, seen)], paid[seen], visits[seen]) if len(seen) else np.zeros(0)
    share = effects / effects.sum() if effects.sum() > 0 else effects
    return spark.createDataFrame([(names[i], float(e), float(s) * float(total["gross"] or 0)) for i, e, s in zip(seen, effects, share)],
                                 "channel string, removal_effect double, revenue double")
