"""Summary-table jobs: input checks, output checks, and checked publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sessionmart.jobs.sessions import FIRST_LAST_CHANNEL_SQL, MONTHLY_ACTIVE_USERS_SQL
from sessionmart.plans.checks import CountCheck, count_report
from sessionmart.plans.summary import (SummarySpec, build_summaries as build_all, build_summary,
                                       channel_summary_spec, mau_summary_spec, nps_summary_spec, output_checks, stage)
from sessionmart.sinks.workspace import fresh_name, new_workspace
from sessionmart.sources.tables import read_table

INPUT_CHECK_SQL = """
SELECT 'user_session_channel' AS check_name, count(*) AS observed, 1::BIGINT AS minimum, count(*) >= 1 AS passed
FROM user_session_channel
UNION ALL
SELECT 'session_timestamp', count(*), 1::BIGINT, count(*) >= 1 FROM session_timestamp"""

_MAU_ROWS = """(SELECT count(*) FROM (SELECT DISTINCT strftime(b.ts, '%Y-%m') FROM session_timestamp b
               JOIN user_session_channel a ON a.sessionid = b.sessionid))"""
_USER_ROWS = "(SELECT count(*) FROM (SELECT DISTINCT userid FROM user_session_channel))"

OUTPUT_CHECK_SQL = f"""
SELECT 'temp_mau_summary' AS check_name, {_MAU_ROWS} AS observed, 1::BIGINT AS minimum, {_MAU_ROWS} >= 1 AS passed
UNION ALL
SELECT 'temp_channel_summary', {_USER_ROWS}, 1::BIGINT, {_USER_ROWS} >= 1"""

BUILD_SUMMARIES_SQL = f"""
SELECT 'mau_summary' AS table_name, true AS input_passed, true AS output_passed, true AS published,
       {_MAU_ROWS} AS row_count
UNION ALL
SELECT 'channel_summary', true, true, true, {_USER_ROWS}"""

# The published tables hold exactly what the two queries return.
MAU_SUMMARY_SQL = MONTHLY_ACTIVE_USERS_SQL
CHANNEL_SUMMARY_SQL = FIRST_LAST_CHANNEL_SQL

NPS_SUMMARY_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS responses, count(*) FILTER (score >= 9) AS promoters,
       count(*) FILTER (score <= 6) AS detractors,
       100.0::DOUBLE * (count(*) FILTER (score >= 9) - count(*) FILTER (score <= 6)) / count(*) AS nps
FROM (SELECT created_at, score FROM nps WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, score DESC NULLS LAST) = 1)
WHERE score BETWEEN 0 AND 10 GROUP BY 1"""

RUN_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("input_passed", T.BooleanType()),
    T.StructField("output_passed", T.BooleanType()),
    T.StructField("published", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
])


def _input_views(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Register the two session inputs as uniquely named temporary views."""
    names = []
    for table in ("user_session_channel", "session_timestamp"):
        view = fresh_name(table)
        read_table(spark, data_dir, table).createOrReplaceTempView(view)
        names.append(view)
    return names[0], names[1]


def _stock_specs(spark: SparkSession, data_dir: str) -> list[SummarySpec]:
    channels, timestamps = _input_views(spark, data_dir)
    return [mau_summary_spec(channels, timestamps), channel_summary_spec(channels, timestamps)]


def input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input checks of both stock summaries, one per source table."""
    checks: dict[str, CountCheck] = {}
    for spec in _stock_specs(spark, data_dir):
        for c in spec.input_checks:
            checks.setdefault(c.name, c)
    return count_report(spark, list(checks.values()))


def output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output checks of both stock summaries, run on their staged results."""
    ws = new_workspace(spark, "summary_stage")
    checks = []
    for spec in _stock_specs(spark, data_dir):
        staged, _ = stage(spark, spec, ws)
        checks.extend(output_checks(spec, staged))
    return count_report(spark, checks)


def build_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stock summaries; one report row per summary."""
    ws = new_workspace(spark, "summaries")
    runs = build_all(spark, _stock_specs(spark, data_dir), ws)
    rows = [(r.table_name, r.input_passed, r.output_passed, r.published, r.row_count) for r in runs]
    return spark.createDataFrame(rows, RUN_REPORT_SCHEMA)


def _published(spark: SparkSession, data_dir: str, which: int) -> DataFrame:
    ws = new_workspace(spark, "summary")
    spec = _stock_specs(spark, data_dir)[which]
    build_summary(spark, spec, ws)
    return spark.table(ws.table(spec.table))


def mau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ``mau_summary`` table after a checked build."""
    return _published(spark, data_dir, 0)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ``channel_summary`` table after a checked build."""
    return _published(spark, data_dir, 1)


def nps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ``nps_summary`` table, the survey's net promoter score per month, after a checked build."""
    ws, view = new_workspace(spark, "summary"), fresh_name("nps")
    read_table(spark, data_dir, "nps").createOrReplaceTempView(view)
    build_summary(spark, nps_summary_spec(view), ws)
    return spark.table(ws.table("nps_summary"))
