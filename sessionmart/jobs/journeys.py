"""Session jobs that count every session once: clean sessions, attribution, retention, reconciliation.

As in ``jobs.sessions``, the SQL constants state what each job returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sessionmart.plans import activity, channels as channel_plans, journeys, propensity
from sessionmart.plans.markov import markov_attribution as attribute_by_removal
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.tables import read_table, session_tables

_CLEAN = """
owners AS (
  SELECT sessionid, userid, channel FROM user_session_channel
  QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY userid NULLS LAST, channel NULLS LAST) = 1),
starts AS (SELECT sessionid, min(ts) AS started_at FROM session_timestamp GROUP BY sessionid),
paid AS (
  SELECT sessionid, count(*) AS payments, sum(amount) AS gross,
         sum(CASE WHEN refunded = false THEN amount END) AS net
  FROM session_transaction WHERE amount IS NOT NULL AND sessionid IN (SELECT sessionid FROM starts) GROUP BY sessionid),
clean AS (
  SELECT o.sessionid, o.userid, o.channel, s.started_at, coalesce(p.payments, 0) AS payments,
         CAST(p.gross AS DECIMAL(28,2)) AS gross_revenue, CAST(coalesce(p.net, 0) AS DECIMAL(28,2)) AS net_revenue
  FROM owners o LEFT JOIN starts s ON o.sessionid = s.sessionid LEFT JOIN paid p ON o.sessionid = p.sessionid)"""

CLEAN_SESSIONS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

CHANNEL_ATTRIBUTION_SQL = f"""
WITH {_CLEAN},
journeys AS (
  SELECT channel, coalesce(gross_revenue, 0) AS gross, started_at, sessionid,
         coalesce(userid::VARCHAR, 'session ' || sessionid) AS journey
  FROM clean),
steps AS (
  SELECT *, row_number() OVER (PARTITION BY journey ORDER BY started_at NULLS LAST, sessionid) AS step FROM journeys),
credits AS (
  SELECT channel, gross, CASE WHEN step = 1 THEN sum(gross) OVER (PARTITION BY journey) ELSE 0 END AS first_credit,
         sum(gross::DOUBLE / step) OVER (PARTITION BY journey ORDER BY step DESC) AS linear_credit
  FROM steps)
SELECT channel, CAST(sum(first_credit) AS DECIMAL(28,2)) AS first_touch, CAST(sum(gross) AS DECIMAL(28,2)) AS last_touch,
       sum(linear_credit) AS linear
FROM credits GROUP BY channel"""

COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT a.userid, date_trunc('month', b.ts) AS month
  FROM session_timestamp b JOIN user_session_channel a ON a.sessionid = b.sessionid
  WHERE a.userid IS NOT NULL AND b.ts IS NOT NULL),
cohorts AS (SELECT userid, month, min(month) OVER (PARTITION BY userid) AS cohort FROM active),
counted AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, count(DISTINCT userid) AS users
  FROM cohorts GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_no, users,
       users / first_value(users) OVER (PARTITION BY cohort ORDER BY month_no) AS retention
FROM counted"""

REVENUE_RECONCILIATION_SQL = """
WITH counted AS (
  SELECT p.amount, (SELECT count(*) FROM user_session_channel a WHERE a.sessionid = p.sessionid) AS s,
         (SELECT count(*) FROM session_timestamp b WHERE b.sessionid = p.sessionid) AS t,
         lower(trim(p.sessionid)) IN (SELECT lower(trim(sessionid)) FROM user_session_channel) AS alike
  FROM session_transaction p)
SELECT CASE WHEN s * t = 1 THEN 'once' WHEN s * t > 1 THEN 'repeated' WHEN s > 0 THEN 'no_timestamp'
            WHEN alike THEN 'damaged_key' ELSE 'unknown_session' END AS outcome,
       count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(amount * s * t), 0) AS DECIMAL(28,2)) AS reported_amount
FROM counted GROUP BY 1"""


ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (
  SELECT DISTINCT a.userid, b.ts::DATE AS day FROM session_timestamp b JOIN user_session_channel a ON a.sessionid = b.sessionid
  WHERE a.userid IS NOT NULL AND b.ts IS NOT NULL)
SELECT (day + i::INTEGER) AS day, count(DISTINCT userid) AS active_users FROM active, range(30) AS later(i) GROUP BY 1"""

CHANNEL_NAMES_SQL = r"""
WITH spellings AS (
  SELECT channel, count(DISTINCT sessionid) AS sessions,
         trim(regexp_replace(lower(channel), '[\s\x0B\x{85}\pZ]+', ' ', 'g'), ' ') AS plain
  FROM user_session_channel WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, first_value(channel) OVER (PARTITION BY plain ORDER BY sessions DESC, channel) AS agreed_name, sessions
FROM spellings"""


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with its user, channel, start and payments, whatever rows are repeated."""
    return journeys.clean_sessions(*session_tables(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per channel, credited to each user's first session, to the paying session, and to all up to it."""
    return journeys.channel_attribution(clean_sessions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users first seen in a month who are back in each later month."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return journeys.cohort_retention(channels, timestamps)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much money the revenue reports count once, count repeatedly or miss, and why."""
    return journeys.revenue_reconciliation(*session_tables(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per channel in proportion to what would be lost without it, by a Markov chain over all journeys."""
    return attribute_by_removal(clean_sessions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the distinct users of the 30 days up to it."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return activity.rolling_active_users(channels, timestamps, days=30)


def yearly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per year and channel, estimated from stored daily summaries that can be merged."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    ws = new_workspace(spark, "user_sketches")
    return activity.yearly_users(activity.refresh_daily_sketches(
        spark, channels, timestamps, ws.table("daily_users"), ws.table_root("daily_users")))


def channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored spelling of a channel with the name that all its spellings agree on."""
    return channel_plans.channel_names(read_table(spark, data_dir, "user_session_channel"))


def return_propensity(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """How likely each user seen before ``cutoff`` is to come back within 30 days of it."""
    channels, timestamps, _ = session_tables(spark, data_dir)
    return propensity.return_propensity(channels, timestamps, cutoff, days=30)
