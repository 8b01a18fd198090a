"""Clean sessions, user journeys, and what the revenue reports count.

The revenue reports multiply payments by every repeated session row.  The
plans here count each session once instead, follow users over their sessions
and months, and account for the difference.

Each table is reduced per session before it meets another, so repeated rows
and busy sessions collapse inside the map tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.dates import month_label
from sessionmart.operators.groups import asc_nulls_last, join_group_values, order_key
from sessionmart.operators.numbering import number_rows
from sessionmart.schemas import MONEY_TOTAL


def _money(amount: Column) -> Column:
    """A sum of money, 0 when there is nothing to add."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def clean_sessions(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per session with its user, channel, first start and payments.

    User and channel come from the same row: that of the lowest userid, then
    channel, nulls last.  Payments without an amount are left out, and those
    of a session without a timestamp row do not count, as in the revenue
    reports.  Repeated channel and timestamp rows change nothing.
    """
    owner = order_key(*[c.alias(f"{name}{i}") for name in ("userid", "channel")
                        for i, c in enumerate(asc_nulls_last(name))])
    owners = channels.groupBy("sessionid").agg(F.min(owner).alias("owner"))
    starts = timestamps.groupBy("sessionid").agg(F.min("ts").alias("started_at"))
    paid = transactions.where(F.col("amount").isNotNull()).groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("gross"),
        F.sum(F.when(~F.col("refunded"), F.col("amount"))).alias("net"))
    return owners.join(starts.join(paid, "sessionid", "left"), "sessionid", "left").select(
        "sessionid", F.col("owner.userid1").alias("userid"), F.col("owner.channel1").alias("channel"), "started_at",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.col("gross").cast(MONEY_TOTAL).alias("gross_revenue"), _money(F.col("net")).alias("net_revenue"))


def channel_attribution(sessions: DataFrame, stretch: int = 100_000) -> DataFrame:
    """Revenue of ``clean_sessions`` rows credited to channels by first touch, last touch and equal shares.

    A journey is a user's sessions from oldest to newest; an anonymous
    session is one of its own.  The revenue of a journey's ``n``-th session
    goes in full to the channel of the first session, in full to its own, or
    in ``n`` equal shares to all up to it.

    A session thus receives a share from itself and every later one.  These
    sums are taken within stretches of ``stretch`` sessions, and then over
    the stretches, so that a journey of any length spreads over many tasks.
    """
    journey = ["userid", "anonymous"]
    rows = sessions.select("userid", F.when(F.col("userid").isNull(), F.col("sessionid")).alias("anonymous"),
                           "sessionid", "started_at", "channel", _money(F.col("gross_revenue")).alias("gross"))
    steps = number_rows(rows, [F.col("started_at").asc_nulls_last(), F.col("sessionid").asc()], journey, "step")
    part = [*journey, "stretch"]
    onward = Window.partitionBy(*part).orderBy(F.col("step").desc())
    steps = (steps.withColumn("stretch", F.floor((F.col("step") - 1) / stretch))
             .withColumn("share", F.col("gross").cast("double") / F.col("step"))
             .withColumn("received", F.sum("share").over(onward)))
    credits = steps.groupBy(*part, "channel").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("received").alias("received"), F.sum("gross").alias("gross"),
        (F.min("step") == 1).alias("opens"))
    later = Window.partitionBy(*journey).orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = (steps.groupBy(*part).agg(F.sum("share").alias("shares"), F.sum("gross").alias("part_gross"))
              .select(*part, F.coalesce(F.sum("shares").over(later), F.lit(0.0)).alias("later"),
                      F.sum("part_gross").over(Window.partitionBy(*journey)).alias("journey_gross")))
    return join_group_values(credits, totals, part).groupBy("channel").agg(
        _money(F.sum(F.when(F.col("opens"), F.col("journey_gross")))).alias("first_touch"),
        _money(F.sum("gross")).alias("last_touch"),
        F.sum(F.col("received") + F.col("sessions") * F.col("later")).alias("linear"))


def cohort_retention(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """How many of the users first active in a month are active again in each later one.

    Anonymous sessions and missing start times are left out.  A user is
    reduced to the set of their active months, which is small however many
    sessions they have.
    """
    months = (timestamps.where(F.col("ts").isNotNull()).groupBy("sessionid")
              .agg(F.collect_set(F.trunc("ts", "month")).alias("months")))
    owners = channels.where(F.col("userid").isNotNull()).select("sessionid", "userid").distinct()
    active = (owners.join(months, "sessionid").select("userid", F.explode("months").alias("month"))
              .groupBy("userid").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    month_no = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    users = active.groupBy("cohort", month_no.cast("int").alias("month_no")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return users.select(month_label("cohort").alias("cohort_month"), "month_no", "users",
                        (F.col("users") / size).alias("retention"))


def revenue_reconciliation(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Payments by what becomes of them in the revenue reports, with their amount and the amount reported.

    A payment is counted ``once``, ``repeated`` (its session has several
    channel or timestamp rows), or missed: ``no_timestamp`` for its session,
    a ``damaged_key`` that differs from a session's only in case or outer
    spaces, or an ``unknown_session``.
    """
    none, no_amount = F.lit(0).cast("long"), F.lit(0).cast(MONEY_TOTAL)

    def per_session(df: DataFrame, **values: Column) -> DataFrame:
        counts = df.groupBy("sessionid").agg(*[v.alias(k) for k, v in values.items()])
        return counts.select("sessionid", *[(F.col(k) if k in values else none).alias(k)
                                            for k in ("channel_rows", "start_rows", "payments")],
                             (F.col("amount") if "amount" in values else no_amount).alias("amount"))

    rows = F.count(F.lit(1))
    counts = (per_session(channels, channel_rows=rows).unionByName(per_session(timestamps, start_rows=rows))
              .unionByName(per_session(transactions, payments=rows, amount=_money(F.sum("amount")))))
    keys = counts.groupBy("sessionid").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])
    # The spellings of one key are few, so each group of this window is small.
    alike = Window.partitionBy(F.lower(F.trim("sessionid")))
    keys = keys.withColumn("spelled_channel_rows", F.sum("channel_rows").over(alike)).where("payments > 0")
    times = F.col("channel_rows") * F.col("start_rows")
    outcome = (F.when(times == 1, "once").when(times > 1, "repeated").when(F.col("channel_rows") > 0, "no_timestamp")
               .when(F.col("spelled_channel_rows") > 0, "damaged_key").otherwise("unknown_session"))
    return keys.groupBy(outcome.alias("outcome")).agg(
        F.sum("payments").alias("payments"), _money(F.sum("amount")).alias("amount"),
        _money(F.sum(F.col("amount").cast(MONEY_TOTAL) * times)).alias("reported_amount"))
