"""Session analytics jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the session tables from
``data_dir`` and returns its result as a DataFrame.  The SQL constants state
what each job returns in plain SQL over the same tables (as DuckDB runs it);
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.functions.dates import calendar_day, format_timestamp, month_label
from sessionmart.plans import analytics
from sessionmart.operators import sessions
from sessionmart.sources.tables import read_table, session_tables

# Flat rows of the session chain: channels, then timestamps, then payments
# through the timestamp row.
_CHAIN = """
chain AS (
  SELECT a.userid, a.sessionid, a.channel, bc.ts, bc.refunded, bc.amount
  FROM user_session_channel a
  LEFT JOIN (SELECT b.sessionid, b.ts, c.refunded, c.amount
             FROM session_timestamp b
             LEFT JOIN session_transaction c ON b.sessionid = c.sessionid) bc
    ON a.sessionid = bc.sessionid)"""

_TIMED = """
timed AS (
  SELECT a.userid, a.sessionid, a.channel, b.ts
  FROM user_session_channel a LEFT JOIN session_timestamp b ON a.sessionid = b.sessionid)"""

_USER_ORDER = "PARTITION BY userid ORDER BY ts ASC NULLS LAST, sessionid ASC, channel ASC NULLS LAST"


def _round_half_up(p: str, u: str) -> str:
    return f"CASE WHEN {u} = 0 THEN NULL ELSE ((200 * {p} + {u}) // (2 * {u}))::DOUBLE / 100 END"


_PAID = "count(DISTINCT CASE WHEN amount IS NOT NULL THEN userid END)"
_USERS = "count(DISTINCT userid)"

FIRST_LAST_CHANNEL_SQL = f"""
WITH {_TIMED},
ranked AS (
  SELECT *, row_number() OVER ({_USER_ORDER}) AS first_rank,
            row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST, sessionid DESC,
                               channel DESC NULLS FIRST) AS last_rank
  FROM timed)
SELECT userid,
       max(CASE WHEN first_rank = 1 THEN channel END) AS first_channel,
       max(CASE WHEN last_rank = 1 THEN channel END) AS last_channel
FROM ranked GROUP BY userid"""

GROSS_REVENUE_BY_USER_SQL = f"""
WITH {_CHAIN}
SELECT userid, CAST(sum(amount) AS DECIMAL(28,2)) AS gross_revenue
FROM chain GROUP BY userid
ORDER BY gross_revenue DESC NULLS LAST, userid ASC NULLS LAST"""

REVENUE_RANKING_SQL = f"""
WITH {_CHAIN},
revenue AS (SELECT userid, CAST(sum(amount) AS DECIMAL(28,2)) AS gross_revenue FROM chain GROUP BY userid)
SELECT userid, gross_revenue,
       CAST(row_number() OVER (ORDER BY gross_revenue DESC NULLS LAST, userid ASC NULLS LAST) AS INTEGER) AS position
FROM revenue ORDER BY position"""

TOP_K_REVENUE_SQL = f"SELECT * FROM ({REVENUE_RANKING_SQL}) WHERE position <= 10"

MONTHLY_CHANNEL_REVENUE_SQL = f"""
WITH {_CHAIN}
SELECT strftime(ts, '%Y-%m') AS yearMonth, channel,
       {_USERS} AS uniqueUsers,
       {_PAID} AS paidUsers,
       {_round_half_up(_PAID, _USERS)} AS conversionRate,
       CAST(sum(amount) AS DECIMAL(28,2)) AS grossRevenue,
       CAST(sum(CASE WHEN refunded = false THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS netRevenue
FROM chain GROUP BY 1, 2"""

MONTHLY_CHANNEL_PAID_RATIO_SQL = f"""
WITH {_CHAIN}
SELECT strftime(ts, '%Y-%m') AS yearMonth, channel,
       {_PAID}::DOUBLE / nullif({_USERS}, 0) AS ratio
FROM chain GROUP BY 1, 2"""

MONTHLY_PAID_SHARE_SQL = f"""
WITH {_CHAIN}
SELECT strftime(ts, '%Y-%m') AS yearMonth, {_round_half_up(_PAID, _USERS)} AS paid_share
FROM chain GROUP BY 1"""

CHANNEL_CONVERSION_SQL = f"""
WITH {_CHAIN}
SELECT channel, {_USERS} AS uniqueUsers, {_PAID} AS paidUsers,
       {_round_half_up(_PAID, _USERS)} AS conversionRate
FROM chain GROUP BY 1"""

PAID_USERS_BY_CHANNEL_SQL = f"""
WITH {_CHAIN}
SELECT channel, {_PAID} AS paid_users FROM chain GROUP BY 1"""

USERS_BY_CHANNEL_SQL = """
SELECT channel, count(DISTINCT userid) AS users FROM user_session_channel GROUP BY 1"""

MONTHLY_CHANNELS_IN_ORDER_SQL = f"""
WITH {_CHAIN},
groups AS (SELECT DISTINCT strftime(ts, '%Y-%m') AS yearMonth, channel FROM chain)
SELECT yearMonth, channel,
       CAST(row_number() OVER (ORDER BY channel ASC NULLS LAST, yearMonth ASC NULLS LAST) AS INTEGER) AS position
FROM groups ORDER BY position"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(b.ts, '%Y-%m') AS month, count(DISTINCT a.userid) AS mau
FROM session_timestamp b JOIN user_session_channel a ON a.sessionid = b.sessionid
GROUP BY 1"""

SESSION_ROWS_PER_USER_SQL = f"""
WITH {_TIMED}
SELECT userid, count(*) AS session_rows, count(ts) AS timed_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM timed GROUP BY userid"""

JOIN_LEFT_CHAIN_SQL = f"WITH {_CHAIN} SELECT * FROM chain"

JOIN_INNER_SQL = """
SELECT a.userid, b.sessionid, a.channel, b.ts
FROM session_timestamp b JOIN user_session_channel a ON a.sessionid = b.sessionid"""

JOIN_LEFT_SQL = f"WITH {_TIMED} SELECT * FROM timed"

FIRST_SESSION_PER_USER_SQL = f"""
WITH {_TIMED},
numbered AS (SELECT *, row_number() OVER ({_USER_ORDER}) AS seq FROM timed)
SELECT userid, sessionid, channel, ts FROM numbered WHERE seq = 1"""

NUMBER_SESSIONS_SQL = f"""
WITH {_TIMED}
SELECT userid, sessionid, channel, ts, CAST(row_number() OVER ({_USER_ORDER}) AS INTEGER) AS seq
FROM timed"""

SESSIONS_WITH_FIRST_CHANNEL_SQL = f"""
WITH {_TIMED}
SELECT userid, sessionid, channel, ts,
       first_value(channel) OVER ({_USER_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_channel
FROM timed"""

SESSIONS_WITH_LAST_CHANNEL_SQL = f"""
WITH {_TIMED}
SELECT userid, sessionid, channel, ts,
       last_value(channel) OVER ({_USER_ORDER} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_channel
FROM timed"""

PAYMENT_AMOUNT_FLAGS_SQL = """
SELECT sessionid, amount, amount IS NOT NULL AS has_amount FROM session_transaction"""

UNREFUNDED_PAYMENTS_SQL = "SELECT * FROM session_transaction WHERE refunded = false"

CONDITIONAL_FACTS_SQL = f"""
WITH {_CHAIN}
SELECT userid, sessionid, refunded, amount,
       CASE WHEN amount IS NOT NULL THEN userid END AS paid_userid,
       CASE WHEN refunded = false THEN amount ELSE 0.00 END AS net_amount
FROM chain"""

PAYMENT_TOTALS_SQL = """
SELECT sessionid, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM session_transaction GROUP BY 1"""

NET_PAYMENT_TOTALS_SQL = """
SELECT sessionid, CAST(sum(CASE WHEN refunded = false THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS net_amount
FROM session_transaction GROUP BY 1"""

SESSION_MONTHS_SQL = "SELECT sessionid, ts, strftime(ts, '%Y-%m') AS month FROM session_timestamp"

SESSION_START_TEXT_SQL = "SELECT sessionid, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM session_timestamp"

TIMESTAMP_ROWS_PER_MONTH_SQL = """
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS timestamp_rows FROM session_timestamp GROUP BY 1"""

SESSION_START_DAYS_SQL = "SELECT sessionid, ts, CAST(ts AS DATE) AS day FROM session_timestamp"

DISTINCT_CHANNEL_ROWS_SQL = "SELECT DISTINCT userid, sessionid, channel FROM user_session_channel"

CHANNEL_ROWS_SQL = "SELECT * FROM user_session_channel"

SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("user_session_channel", "session_timestamp", "session_transaction",
              "name_gender_files", "price_fetches", "stock_info", "nps"))


# --- jobs ---------------------------------------------------------------------

def first_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First- and last-touch channel of every user."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return analytics.first_last_channel(channels, timestamps)


def gross_revenue_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per user, refunds included, largest first."""
    return analytics.gross_revenue_by_user(*session_tables(spark, data_dir))


def top_k_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the highest gross revenue and their places."""
    return analytics.top_k_revenue(*session_tables(spark, data_dir), k=10)


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user by gross revenue, largest first, with its place."""
    return analytics.revenue_ranking(*session_tables(spark, data_dir))


def monthly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, paying users, conversion rate, gross and net revenue per month and channel."""
    return analytics.monthly_channel_revenue(*session_tables(spark, data_dir))


def monthly_channel_paid_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded share of paying users per month and channel."""
    return analytics.monthly_channel_paid_ratio(*session_tables(spark, data_dir))


def monthly_paid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of paying users per month over all channels, rounded half up."""
    return analytics.monthly_paid_share(*session_tables(spark, data_dir))


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, paying users and conversion rate per channel over all time."""
    return analytics.channel_conversion(*session_tables(spark, data_dir))


def paid_users_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying users per channel value."""
    return analytics.paid_users_by_channel(*session_tables(spark, data_dir))


def users_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per channel value."""
    return analytics.users_by_channel(read_table(spark, data_dir, "user_session_channel"))


def monthly_channels_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month and channel groups in channel, then month order, with their places."""
    return analytics.monthly_channels_in_order(*session_tables(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a session in each calendar month."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return analytics.monthly_active_users(channels, timestamps)


def session_rows_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: session rows, timed rows, and first and last start."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return analytics.session_rows_per_user(channels, timestamps)


def join_left_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat session facts: each channel row with its start times and payments."""
    return sessions.join_left_chain(*session_tables(spark, data_dir))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions present in both the timestamp and the channel tables."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return sessions.join_inner(timestamps, channels)


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel row with its start times, keeping sessions without one."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return sessions.join_left(channels, timestamps)


def first_session_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first session row in time order."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return analytics.first_session_per_user(channels, timestamps)


def number_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's session rows numbered from oldest to newest."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return analytics.number_sessions(channels, timestamps)


def sessions_with_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session row with its user's first channel."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return analytics.sessions_with_first_channel(channels, timestamps)


def sessions_with_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session row with its user's last channel."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return analytics.sessions_with_last_channel(channels, timestamps)


def payment_amount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with a flag telling whether it has an amount."""
    payments = read_table(spark, data_dir, "session_transaction")
    return payments.select("sessionid", "amount", F.col("amount").isNotNull().alias("has_amount"))


def unrefunded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose refunded flag is false."""
    payments = read_table(spark, data_dir, "session_transaction")
    # Three-valued: a null flag is not false, so those rows are left out.
    return payments.where(F.col("refunded") == F.lit(False))


def conditional_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat session fact with its paying user and net amount."""
    chain = sessions.join_left_chain(*session_tables(spark, data_dir))
    return chain.select(
        "userid", "sessionid", "refunded", "amount",
        F.when(F.col("amount").isNotNull(), F.col("userid")).alias("paid_userid"),
        sessions.net_amount().alias("net_amount"),
    )


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amounts per session key."""
    return analytics.payment_totals(read_table(spark, data_dir, "session_transaction"))


def net_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amounts not refunded per session key."""
    return analytics.net_payment_totals(read_table(spark, data_dir, "session_transaction"))


def session_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session start with its year-month label."""
    starts = read_table(spark, data_dir, "session_timestamp")
    return starts.select("sessionid", "ts", month_label("ts").alias("month"))


def session_start_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session start with its time as text to the second."""
    starts = read_table(spark, data_dir, "session_timestamp")
    return starts.select("sessionid", "ts", format_timestamp("ts").alias("ts_text"))


def timestamp_rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session start rows per calendar month."""
    return analytics.timestamp_rows_per_month(read_table(spark, data_dir, "session_timestamp"))


def session_start_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session start with its calendar day."""
    starts = read_table(spark, data_dir, "session_timestamp")
    return starts.select("*", calendar_day("ts").alias("day"))


def distinct_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel rows without exact repeats."""
    return read_table(spark, data_dir, "user_session_channel").distinct()


def channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel table as stored."""
    return read_table(spark, data_dir, "user_session_channel")


SOURCE_TABLES = ("user_session_channel", "session_timestamp", "session_transaction",
                 "name_gender_files", "price_fetches", "stock_info", "nps")


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each source table, as one job over all the scans."""
    counts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in SOURCE_TABLES]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
