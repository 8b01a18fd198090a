"""Visits and funnels from the event log.

One user can have a large share of all events, so a user's events are never
sorted in one task.  They are reduced or ordered within short stretches of time
first, and only one row per stretch takes part in what spans stretches: the
calendar bounds these, not the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.operators.groups import join_group_values

PAUSE = "30 minutes"


def interval(length: str) -> Column:
    """A length of time such as ``30 minutes`` as an interval."""
    return F.expr(f"INTERVAL '{length}'")


def visits(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """A user's events (``user_id``, ``ts``, ``event_id``), cut wherever ``pause`` or more passes between two of them.

    Each visit has its first and last time, and its number of distinct event
    ids.  Events without a user or time are left out, and repeated rows change
    nothing.

    Events within one stretch of the length of the pause are always one
    visit's, so only the first and last time of each stretch decide the cuts.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", F.window("ts", pause)["start"].alias("stretch"), "ts", "event_id")
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    before = F.lag("last").over(in_order)
    opens = before.isNull() | (F.col("first") >= before + interval(pause))
    stretches = known.groupBy("user_id", "stretch").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    stretches = (stretches.withColumn("opened", F.when(opens, F.col("first")))
                 .select("user_id", "stretch", "last", F.last("opened", ignorenulls=True).over(in_order).alias("visit_start")))
    ids = join_group_values(known.select("user_id", "stretch", "event_id").distinct(), stretches, ["user_id", "stretch"])
    return ids.groupBy("user_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.count_distinct("event_id").alias("events"))


def next_later(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` (one per ``user_id`` and ``ts``, with its ``hour``) plus ``name``: the user's next later ``value`` that isn't null."""
    back = lambda *by, order: Window.partitionBy(*by).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    first = F.min_by(value, F.when(F.col(value).isNotNull(), F.col("ts")))
    hours = rows.groupBy("user_id", "hour").agg(first.alias("first")).select(
        "user_id", "hour", F.last("first", ignorenulls=True).over(back("user_id", order="hour")).alias("__after"))
    soon = rows.withColumn("__soon", F.last(value, ignorenulls=True).over(back("user_id", "hour", order="ts")))
    return (soon.join(hours, ["user_id", "hour"]).withColumn(name, F.coalesce("__soon", "__after"))
            .select(*rows.columns, name))


def event_funnel(events: DataFrame, steps: Sequence[str] = ("view", "click", "purchase"), within: str = "24 hours") -> DataFrame:
    """Per day and step, the users who began that day and got so far: ``day``, ``step``, ``event_type``, ``users``.

    A chain begins with an event of the first type; each further one comes
    strictly later than the one before, and at most ``within`` after the
    first.  Other events may lie between.  Days without a first event have no
    rows.  From the last step to the first, each event learns when the chain
    could go on: taking the next event of each type is always best.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").where(F.col("event_type").isin(list(steps)))
    rows = known.groupBy("user_id", F.window("ts", "1 hour")["start"].alias("hour"), "ts").agg(
        *[F.max(F.col("event_type") == step).alias(f"is{i}") for i, step in enumerate(steps)])
    rows = rows.withColumn("then", F.array().cast("array<timestamp_ntz>"))
    for i in reversed(range(1, len(steps))):
        chain = F.when(F.col(f"is{i}"), F.concat(F.array("ts"), F.coalesce("then", F.array().cast("array<timestamp_ntz>"))))
        rows = next_later(rows.withColumn("chain", chain).drop("then"), "chain", "then").drop("chain")
    reached = 1 + F.coalesce(F.size(F.filter("then", lambda t: t <= F.col("ts") + interval(within))), F.lit(0))
    users = (rows.where("is0").groupBy(F.col("ts").cast("date").alias("day"), "user_id").agg(F.max(reached).alias("reached"))
             .groupBy("day").agg(*[F.count_if(F.col("reached") > i).alias(f"users{i}") for i in range(len(steps))]))
    return users.select("day", F.inline(F.array(*[F.struct(
        F.lit(i + 1).alias("step"), F.lit(step).alias("event_type"), F.col(f"users{i}").alias("users")) for i, step in enumerate(steps)])))
