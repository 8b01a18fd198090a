"""How likely users are to come back, told by what became of users like them.

A user's position at some date is how many days they had been active on by
then, ever and in the last year, in levels that widen as the numbers grow.
The score is the share of users who came back from the same position at
earlier dates.  Few users share a rare position, so its share leans on that of
all users with as many days ever, and this one on that of all users.

All of it is counts, so reruns and repeated rows change no score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.operators.groups import join_group_values
from sessionmart.plans.activity import active_days

LEAN = 20.0  # a share counts this many users of the wider group


def _level(days: str) -> Column:
    return F.floor(3 * F.log2(1 + F.col(days))).cast("int")


def return_propensity(channels: DataFrame, timestamps: DataFrame, cutoff: dt.date, days: int = 30,
                      periods: int = 12) -> DataFrame:
    """``userid`` and ``score``, the probability of a session in the ``days`` from ``cutoff`` on.

    One row for each known user with a session before ``cutoff``.  Only
    sessions before it are looked at: the outcomes to learn from are those of
    the last ``periods`` stretches of ``days``.  Without any, scores are 0.5.
    """
    before = active_days(channels, timestamps, "userid").where(F.col("day") < F.lit(cutoff)).distinct()

    def position(periods_ago: int) -> Column:
        age = F.datediff(F.date_sub(F.lit(cutoff), days * periods_ago), "day")
        came_back = F.count_if(age.between(1 - days, 0)) > 0
        return F.struct(F.lit(periods_ago).alias("ago"), F.count_if(age > 0).alias("ever"),
                        F.count_if(age.between(1, 365)).alias("lately"),
                        (came_back if periods_ago else F.lit(None)).cast("int").alias("came_back"))

    positions = (before.groupBy("userid").agg(F.array(*map(position, range(periods + 1))).alias("positions"))
                 .select("userid", F.inline("positions")).where("ever > 0")
                 .withColumns({"ever": _level("ever"), "lately": _level("lately")}))
    # A few hundred rows at most, as levels widen.  Present positions are among them, with no outcome yet.
    shares = positions.groupBy("ever", "lately").agg(F.count("came_back").alias("users"),
                                                     F.coalesce(F.sum("came_back"), F.lit(0)).alias("returned"))
    everyone, as_many = Window.partitionBy(), Window.partitionBy("ever")
    of_all = (F.sum("returned").over(everyone) + 1) / (F.sum("users").over(everyone) + 2)
    of_as_many = (F.sum("returned").over(as_many) + LEAN * F.col("of_all")) / (F.sum("users").over(as_many) + LEAN)
    scores = (shares.withColumn("of_all", of_all).withColumn("of_as_many", of_as_many)
              .select("ever", "lately", ((F.col("returned") + LEAN * F.col("of_as_many")) / (F.col("users") + LEAN)).alias("score")))
    return join_group_values(positions.where("ago = 0"), scores, ["ever", "lately"]).select("userid", "score")
