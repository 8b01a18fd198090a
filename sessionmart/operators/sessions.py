"""Joins of the three session tables.

``channels`` (user_session_channel: userid, sessionid, channel),
``timestamps`` (session_timestamp: sessionid, ts) and ``transactions``
(session_transaction: sessionid, refunded, amount) share the text key
``sessionid``, matched exactly.  Payments reach a session only through its
timestamp row, so a payment of a session without a timestamp is never
counted.  No table is deduplicated: repeated rows multiply.

``join_left_chain`` builds the flat rows.  The aggregate queries instead use
``session_facts``, which holds the same rows in compact form: payments are
collapsed per session, timestamps per session (or per session and month)
and channel rows per (session, user, channel), each with partial (map-side)
aggregation, and every fact row carries the number of flat rows it stands
for.  Repeated rows therefore never multiply inside a join, and copies of a
busy session collapse inside each map task before any shuffle, so no task
receives a large share of one session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.dates import month_label
from sessionmart.schemas import MONEY


def join_inner(timestamps: DataFrame, channels: DataFrame) -> DataFrame:
    """Session rows present in both tables: userid, sessionid, channel, ts."""
    return (timestamps.join(channels, "sessionid", "inner")
            .select("userid", "sessionid", "channel", "ts"))


def join_left(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Every channel row with its timestamps; null ts when a session has none."""
    return (channels.join(timestamps, "sessionid", "left")
            .select("userid", "sessionid", "channel", "ts"))


def join_left_chain(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Flat session facts: channels ⟕ (timestamps ⟕ transactions).

    The inner join is keyed on the timestamp row's sessionid, so a payment
    whose session has no timestamp never appears.
    """
    timed = timestamps.join(transactions, "sessionid", "left").withColumnRenamed("sessionid", "__timed")
    # The null-safe key puts a fresh shuffle under both sides, which lets adaptive execution split a hot session.
    return (channels.join(timed, F.col("sessionid").eqNullSafe(F.col("__timed")), "left")
            .select("userid", "sessionid", "channel", "ts", "refunded", "amount"))


def net_amount(refunded: str = "refunded", amount: str = "amount"):
    """``amount`` when ``refunded`` is false, else 0.00 (a null flag gives 0.00)."""
    return (F.when(~F.col(refunded), F.col(amount))
            .otherwise(F.lit(0).cast(MONEY)))


def session_facts(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame,
                  by_month: bool = False) -> DataFrame:
    """``join_left_chain`` in compact, weighted form.

    One row per distinct channel row and timestamp group of its session, with

    * ``weight``: how many flat rows share these values apart from payments,
    * ``gross``: the sum of those flat rows' non-null amounts (null if none),
    * ``net``: the sum of their net amounts (0 when the session has no payment
      row; null when every payment row is "not refunded" without an amount),
    * ``paid``: whether any of them has a non-null amount.

    Summing ``gross`` and ``net`` and OR-ing ``paid`` over any grouping gives
    exactly what the flat rows would give.  Timestamps are grouped per
    session, or per session and calendar month (column ``month``) when
    ``by_month`` is set.
    """
    owners, starts, payments = session_parts(channels, timestamps, transactions, by_month)
    timed = starts.join(payments, "sessionid", "left")
    joined = owners.join(timed, "sessionid", "left")
    return joined.select("userid", "sessionid", "channel", *(["month"] if by_month else []), *fact_measures())


def session_parts(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame,
                  by_month: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables combined per session, as ``session_facts`` joins them.

    Distinct channel rows with their ``channel_rows`` copies, timestamp groups
    with their ``ts_rows``, and payments with sums and the number of amounts.
    Parts of different rows are merged by summing these measures per key.
    """
    payments = transactions.groupBy("sessionid").agg(
        F.sum("amount").alias("amount_sum"),
        F.sum(net_amount()).alias("net_sum"),
        F.count("amount").alias("amount_rows"),
    )
    grain = [month_label("ts").alias("month")] if by_month else []
    starts = timestamps.groupBy("sessionid", *grain).agg(F.count(F.lit(1)).alias("ts_rows"))
    return session_owners(channels, counted=True), starts, payments


def fact_measures() -> list[Column]:
    """The measures of ``session_facts`` over joined ``session_parts``; what a session lacks is null."""
    weight = F.col("channel_rows") * F.coalesce(F.col("ts_rows"), F.lit(1))
    return [
        weight.alias("weight"),
        (F.col("amount_sum") * weight).alias("gross"),
        F.when(F.col("amount_rows").isNull(), F.lit(0).cast(MONEY))
         .otherwise(F.col("net_sum") * weight).alias("net"),
        (F.coalesce(F.col("amount_rows"), F.lit(0)) > 0).alias("paid"),
    ]


def session_owners(channels: DataFrame, counted: bool = False) -> DataFrame:
    """Distinct (sessionid, userid, channel) rows, with ``channel_rows`` copies if ``counted``.

    Copies collapse inside each map task before the shuffle, so a session
    stored very many times never reaches one task whole.
    """
    if counted:
        return channels.groupBy("sessionid", "userid", "channel").agg(
            F.count(F.lit(1)).alias("channel_rows"))
    return channels.select("sessionid", "userid", "channel").distinct()


def session_bounds(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Channel rows with the first and last place of their session in time.

    A session's rows in ``join_left`` sort by ts ascending with null last, so
    its earliest place is its smallest ts, and its latest place is "untimed"
    (after every timed row) when the session has no timestamp row or a row
    with a null ts.  Both inputs are reduced per session before the join;
    repeated rows do not change first or last places.
    """
    bounds = timestamps.groupBy("sessionid").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.count(F.lit(1)) > F.count("ts")).alias("has_untimed"),
    )
    return (session_owners(channels).join(bounds, "sessionid", "left")
            .withColumn("last_untimed", F.coalesce(F.col("has_untimed"), F.lit(True)))
            .withColumn("last_ts", F.when(~F.col("last_untimed"), F.col("last_ts")))
            .drop("has_untimed"))
