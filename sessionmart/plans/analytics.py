"""Session analytics: attribution, revenue, conversion and active users.

All queries take the three session tables (see ``operators.sessions``) and
return lazy DataFrames.  Aggregates run over ``session_facts``, whose rows
are collapsed per session before any join, and count distinct users by
grouping on (group, user) first, so no query expands rows for two distinct
counts and a busy user is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.dates import month_label
from sessionmart.functions.numeric import round_half_up_ratio, safe_divide
from sessionmart.operators.groups import join_group_values, order_key
from sessionmart.operators.numbering import number_rows
from sessionmart.operators.sessions import join_left, net_amount, session_bounds, session_facts
from sessionmart.schemas import MONEY_TOTAL


# --- attribution --------------------------------------------------------------

def _first_key() -> Column:
    """A session row's earliest place: ts (null last), sessionid, channel (null last)."""
    return order_key(F.col("first_ts").isNull().alias("untimed"), F.col("first_ts").alias("ts"),
                     F.col("sessionid"), F.col("channel").isNull().alias("no_channel"),
                     F.col("channel"))


def _last_key() -> Column:
    """A session row's latest place; untimed sessions sort after all timed ones."""
    return order_key(F.col("last_untimed").alias("untimed"), F.col("last_ts").alias("ts"),
                     F.col("sessionid"), F.col("channel").isNull().alias("no_channel"),
                     F.col("channel"))


def first_last_channel(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """First- and last-touch channel of every user (null userid is one user).

    A user's sessions are ordered by start time with untimed sessions last,
    then by sessionid and channel.  Computed as the minimum and maximum of
    an ordering key per user, so each map task reduces its share of a busy
    user before the shuffle.
    """
    rows = session_bounds(channels, timestamps)
    # The channel is the key's last field, so the smallest and largest keys
    # carry the first and last channel themselves.
    return rows.groupBy("userid").agg(
        F.min(_first_key()).alias("first"),
        F.max(_last_key()).alias("last"),
    ).select("userid", F.col("first.channel").alias("first_channel"),
             F.col("last.channel").alias("last_channel"))


def first_session_per_user(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Each user's first row of ``join_left`` (row number 1): sessionid, channel, ts.

    A session's earliest row has its smallest start time, so the per-session
    bounds (reduced before the join) are enough; repeated rows never meet.
    """
    rows = session_bounds(channels, timestamps)
    first = rows.groupBy("userid").agg(F.min(_first_key()).alias("first"))
    return first.select("userid", "first.sessionid", "first.channel", F.col("first.ts").alias("ts"))


def session_order() -> list[Column]:
    """The order of a user's ``join_left`` rows: ts (null last), sessionid, channel (null last)."""
    return [F.col("ts").asc_nulls_last(), F.col("sessionid").asc(), F.col("channel").asc_nulls_last()]


def number_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """``join_left`` rows numbered per user from oldest to newest (``seq``)."""
    numbered = number_rows(join_left(channels, timestamps), session_order(), ["userid"], "seq")
    return numbered.withColumn("seq", F.col("seq").cast("int"))


def sessions_with_first_channel(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Every ``join_left`` row with its user's first channel.

    The first channel is computed per user from per-session bounds, as in
    ``first_last_channel``, and joined back to the rows.
    """
    per_user = first_last_channel(channels, timestamps).select("userid", "first_channel")
    return join_group_values(join_left(channels, timestamps), per_user, ["userid"])


def sessions_with_last_channel(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Every ``join_left`` row with its user's last channel (untimed sessions count as latest)."""
    per_user = first_last_channel(channels, timestamps).select("userid", "last_channel")
    return join_group_values(join_left(channels, timestamps), per_user, ["userid"])


def session_rows_per_user(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Per user, over ``join_left`` as a derived input: row counts and first/last start.

    The counts are sums of per-session multiplicities (channel copies times
    timestamp rows), so the join is never expanded row by row.
    """
    owners = channels.groupBy("sessionid", "userid").agg(F.count(F.lit(1)).alias("channel_rows"))
    starts = timestamps.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("ts_rows"), F.count("ts").alias("timed"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    rows = owners.join(starts, "sessionid", "left")
    return rows.groupBy("userid").agg(
        F.sum(F.col("channel_rows") * F.coalesce("ts_rows", F.lit(1))).alias("session_rows"),
        F.sum(F.col("channel_rows") * F.coalesce("timed", F.lit(0))).alias("timed_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


# --- revenue ------------------------------------------------------------------

def _revenue_order() -> list[Column]:
    return [F.col("gross_revenue").desc_nulls_last(), F.col("userid").asc_nulls_last()]


def revenue_per_user(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Gross revenue per user (null when the user has no amount), in no particular order."""
    facts = session_facts(channels, timestamps, transactions)
    return facts.groupBy("userid").agg(F.sum("gross").cast(MONEY_TOTAL).alias("gross_revenue"))


def gross_revenue_by_user(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame,
                          limit: int | None = None) -> DataFrame:
    """Sum of all amounts per user, refunds included, largest first.

    Users without any amount keep a null revenue and sort last; ties are
    broken by userid.  ``limit`` keeps only the first rows of that order.
    """
    ordered = revenue_per_user(channels, timestamps, transactions).orderBy(*_revenue_order())
    return ordered.limit(limit) if limit is not None else ordered


def top_k_revenue(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame,
                  k: int = 10) -> DataFrame:
    """The ``k`` users with the highest gross revenue, with their 1-based ``position``."""
    top = gross_revenue_by_user(channels, timestamps, transactions, limit=k)
    # At most k rows reach this window, so its single partition stays small.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*_revenue_order())))


def revenue_ranking(channels: DataFrame, timestamps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every user by gross revenue, largest first, with its 1-based ``position``."""
    revenue = revenue_per_user(channels, timestamps, transactions)
    return number_rows(revenue, _revenue_order(), name="position").withColumn("position", F.col("position").cast("int"))


# --- funnel -------------------------------------------------------------------

def _users_by(facts: DataFrame, *groups: Column | str) -> DataFrame:
    """One row per group and user: whether the user paid, and the user's revenue."""
    return facts.groupBy(*groups, "userid").agg(
        F.max("paid").alias("paid"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
    )


def _funnel(users: DataFrame, *groups: str) -> DataFrame:
    return users.groupBy(*groups).agg(
        F.count("userid").alias("uniqueUsers"),
        F.count(F.when(F.col("paid"), F.col("userid"))).alias("paidUsers"),
        F.sum("gross").cast(MONEY_TOTAL).alias("grossRevenue"),
        F.sum("net").cast(MONEY_TOTAL).alias("netRevenue"),
    )


def monthly_channel_revenue(channels: DataFrame, timestamps: DataFrame,
                            transactions: DataFrame) -> DataFrame:
    """Per calendar month and channel: unique and paying users, conversion, revenue.

    A paying user has any non-null amount, zero or refunded ones included.
    ``conversionRate`` is paidUsers/uniqueUsers rounded half up to two places
    (null without users).  ``grossRevenue`` sums all amounts (null without
    any); ``netRevenue`` sums amounts not refunded, a null flag counting 0.
    Sessions without a timestamp form the null month.
    """
    facts = session_facts(channels, timestamps, transactions, by_month=True)
    users = _users_by(facts, F.col("month").alias("yearMonth"), "channel")
    return _funnel(users, "yearMonth", "channel").select(
        "yearMonth", "channel", "uniqueUsers", "paidUsers",
        round_half_up_ratio("paidUsers", "uniqueUsers").alias("conversionRate"),
        "grossRevenue", "netRevenue",
    )


def monthly_channel_paid_ratio(channels: DataFrame, timestamps: DataFrame,
                               transactions: DataFrame) -> DataFrame:
    """Unrounded share of paying users per month and channel; null without users."""
    facts = session_facts(channels, timestamps, transactions, by_month=True)
    users = _users_by(facts, F.col("month").alias("yearMonth"), "channel")
    return _funnel(users, "yearMonth", "channel").select(
        "yearMonth", "channel", safe_divide("paidUsers", "uniqueUsers").alias("ratio"))


def monthly_paid_share(channels: DataFrame, timestamps: DataFrame,
                       transactions: DataFrame) -> DataFrame:
    """Share of paying users per calendar month over all channels, rounded half up."""
    facts = session_facts(channels, timestamps, transactions, by_month=True)
    users = _users_by(facts, F.col("month").alias("yearMonth"))
    return _funnel(users, "yearMonth").select(
        "yearMonth", round_half_up_ratio("paidUsers", "uniqueUsers").alias("paid_share"))


def channel_conversion(channels: DataFrame, timestamps: DataFrame,
                       transactions: DataFrame) -> DataFrame:
    """Per channel over all time: unique and paying users and their conversion rate."""
    facts = session_facts(channels, timestamps, transactions)
    counted = _funnel(_users_by(facts, "channel"), "channel")
    # The ratio refers to the two counts by their output names.
    return counted.select(
        "channel", "uniqueUsers", "paidUsers",
        round_half_up_ratio("paidUsers", "uniqueUsers").alias("conversionRate"))


def paid_users_by_channel(channels: DataFrame, timestamps: DataFrame,
                          transactions: DataFrame) -> DataFrame:
    """Distinct paying users per channel value."""
    facts = session_facts(channels, timestamps, transactions)
    users = _users_by(facts, "channel")
    return users.groupBy("channel").agg(
        F.count(F.when(F.col("paid"), F.col("userid"))).alias("paid_users"))


def users_by_channel(channels: DataFrame) -> DataFrame:
    """Exact number of distinct users per channel value (null channel is one group)."""
    return channels.groupBy("channel").agg(F.count_distinct("userid").alias("users"))


def monthly_channels_in_order(channels: DataFrame, timestamps: DataFrame,
                              transactions: DataFrame) -> DataFrame:
    """The (yearMonth, channel) groups ordered by channel then month, nulls last, with ``position``."""
    groups = monthly_channel_revenue(channels, timestamps, transactions).select("yearMonth", "channel")
    order = [F.col("channel").asc_nulls_last(), F.col("yearMonth").asc_nulls_last()]
    return number_rows(groups, order, name="position").withColumn("position", F.col("position").cast("int"))


# --- activity -----------------------------------------------------------------

def monthly_active_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Distinct users with a session in each calendar month.

    Timestamp rows are inner-joined to channel rows.  Each session's months
    are first collected per session (at most one entry per calendar month,
    and the null month for a null ts) and channel rows reduced to distinct
    (session, user) pairs, both map-side, so repeated sessions collapse
    before the join.
    """
    months = timestamps.groupBy("sessionid").agg(
        F.collect_set(month_label("ts")).alias("months"),
        F.max(F.col("ts").isNull()).alias("untimed"),
    )
    all_months = F.when(F.col("untimed"), F.concat(F.col("months"), F.array(F.lit(None).cast("string")))) \
        .otherwise(F.col("months"))
    users = channels.select("sessionid", "userid").distinct()
    pairs = (users.join(months, "sessionid", "inner")
             .select(F.explode(all_months).alias("month"), "userid"))
    return pairs.groupBy("month").agg(F.count_distinct("userid").alias("mau"))


def timestamp_rows_per_month(timestamps: DataFrame) -> DataFrame:
    """Timestamp rows per calendar month label (null ts is the null month)."""
    return timestamps.groupBy(month_label("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("timestamp_rows"))


# --- payments -----------------------------------------------------------------

def payment_totals(transactions: DataFrame) -> DataFrame:
    """Sum of amounts per exact sessionid; null when no amount is present."""
    return transactions.groupBy("sessionid").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"))


def net_payment_totals(transactions: DataFrame) -> DataFrame:
    """Sum of amounts not refunded per exact sessionid; refunded or unknown rows add 0."""
    return transactions.groupBy("sessionid").agg(
        F.sum(net_amount()).cast(MONEY_TOTAL).alias("net_amount"))
