"""Checked summary builds and key checks.  Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sessionmart.jobs import summaries, surveys
from sessionmart.operators.keys import key_violations
from sessionmart.plans.checks import CountCheck
from sessionmart.plans.summary import (SummariesFailed, SummaryCheckFailed, SummarySpec, build_summaries, build_summary,
                                       mau_summary_spec)
from sessionmart.schemas import NPS, SESSION_TIMESTAMP, USER_SESSION_CHANNEL
from sessionmart.sinks.workspace import fresh_name, new_workspace
from tests.support import assert_same_rows


def test_key_violations(spark):
    nps = spark.createDataFrame([(1, None, 5), (1, None, 6), (2, None, 7), (None, None, 8)], NPS)
    got = sorted((r.id is None, r.id, r.row_count) for r in key_violations(nps, "id").collect())
    assert got == [(False, 1, 2), (True, None, 1)]


@pytest.fixture()
def views(spark):
    channels, timestamps = fresh_name("channels"), fresh_name("timestamps")
    spark.createDataFrame([(1, "s1", "A"), (2, "s2", "B")], USER_SESSION_CHANNEL) \
        .createOrReplaceTempView(channels)
    spark.createDataFrame([("s1", dt.datetime(2020, 1, 5)), ("s2", dt.datetime(2020, 2, 5))],
                          SESSION_TIMESTAMP).createOrReplaceTempView(timestamps)
    return channels, timestamps


def test_build_publishes_and_reruns(spark, views):
    ws = new_workspace(spark, "summary_test")
    spec = mau_summary_spec(*views)
    run = build_summary(spark, spec, ws)
    assert run.published and run.input_passed and run.output_passed and run.row_count == 2
    first = sorted(tuple(r) for r in spark.table(ws.table("mau_summary")).collect())
    build_summary(spark, spec, ws)
    assert sorted(tuple(r) for r in spark.table(ws.table("mau_summary")).collect()) == first
    assert not spark.catalog.tableExists(ws.table("temp_mau_summary"))


def test_failed_checks_keep_published_table(spark, views):
    ws = new_workspace(spark, "summary_fail")
    spec = mau_summary_spec(*views)
    build_summary(spark, spec, ws)
    before = sorted(tuple(r) for r in spark.table(ws.table("mau_summary")).collect())

    empty = fresh_name("empty")
    spark.createDataFrame([], SESSION_TIMESTAMP).createOrReplaceTempView(empty)
    failing_input = mau_summary_spec(views[0], empty)
    with pytest.raises(SummaryCheckFailed) as info:
        build_summary(spark, failing_input, ws)
    assert info.value.run.input_passed is False and not info.value.run.published

    failing_output = SummarySpec("mau_summary", f"SELECT * FROM {empty}",
                                 input_checks=(CountCheck("t", views[0], 1),))
    with pytest.raises(SummaryCheckFailed) as info:
        build_summary(spark, failing_output, ws)
    assert info.value.run.output_passed is False
    assert sorted(tuple(r) for r in spark.table(ws.table("mau_summary")).collect()) == before


def test_build_summaries_reports_all_then_raises(spark, views):
    from sessionmart.plans.summary import SummariesFailed, build_summaries, channel_summary_spec

    ws = new_workspace(spark, "summaries_test")
    runs = build_summaries(spark, [mau_summary_spec(*views), channel_summary_spec(*views)], ws)
    assert [(r.table_name, r.published, r.row_count) for r in runs] == [
        ("mau_summary", True, 2), ("channel_summary", True, 2)]

    empty = fresh_name("empty")
    spark.createDataFrame([], USER_SESSION_CHANNEL).createOrReplaceTempView(empty)
    with pytest.raises(SummariesFailed) as info:
        build_summaries(spark, [mau_summary_spec(empty, views[1]), channel_summary_spec(*views)], ws)
    assert [(r.table_name, r.published) for r in info.value.runs] == [
        ("mau_summary", False), ("channel_summary", True)]
    assert spark.table(ws.table("mau_summary")).count() == 2


def test_spec_from_dict_of_sql(spark, views):
    from sessionmart.plans.summary import SummarySpec

    channels, timestamps = views
    spec = SummarySpec.from_dict({
        "table": "mau_summary",
        "main_sql": f"""SELECT date_format(a.ts, 'yyyy-MM') AS month, COUNT(DISTINCT b.userid) AS mau
                        FROM {timestamps} a JOIN {channels} b ON a.sessionid = b.sessionid GROUP BY 1""",
        "input_check": [{"sql": f"SELECT COUNT(1) FROM {timestamps}", "count": 1},
                        {"sql": f"SELECT COUNT(1) FROM {channels}", "count": 1}],
        "output_check": [{"sql": "SELECT COUNT(1) FROM {schema}.temp_{table}", "count": 1}],
    })
    ws = new_workspace(spark, "dict_spec")
    run = build_summary(spark, spec, ws)
    assert run.published and run.row_count == 2
    assert [r["check_name"] for r in run.report] == ["input_1", "input_2", "output_1"]

    failing = SummarySpec.from_dict({
        "table": "mau_summary", "main_sql": f"SELECT * FROM {timestamps} WHERE false",
        "output_check": [{"sql": "SELECT COUNT(1) FROM {schema}.temp_{table}", "count": 1}],
    })
    with pytest.raises(SummaryCheckFailed):
        build_summary(spark, failing, ws)
    assert spark.table(ws.table("mau_summary")).count() == 2


def test_published_table_survives_a_failed_recreation(spark, views):
    from sessionmart.plans.summary import _recreate

    ws = new_workspace(spark, "recreate")
    spark.range(3).write.parquet(ws.table_root("t"))
    spark.sql(f"CREATE TABLE {ws.table('t')} (id BIGINT) USING parquet LOCATION '{ws.table_root('t')}'")
    with pytest.raises(Exception):
        _recreate(spark, ws.table("t"), "(id NO_SUCH_TYPE) USING parquet")
    assert spark.table(ws.table("t")).count() == 3


def test_a_broken_query_does_not_hide_other_summaries(spark, views):
    ws = new_workspace(spark, "broken")
    specs = [SummarySpec("broken", "SELECT no_such_column"), SummarySpec("fine", "SELECT 1 AS one")]
    with pytest.raises(SummariesFailed) as failed:
        build_summaries(spark, specs, ws)
    assert [(r.table_name, r.published, r.error is not None) for r in failed.value.runs] == [
        ("broken", False, True), ("fine", True, False)]
    assert spark.table(ws.table("fine")).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(summaries.nps_summary, summaries.NPS_SUMMARY_SQL),
                                     (surveys.survey_table, surveys.SURVEY_TABLE_SQL)])
def test_survey_tables_match_sql(spark, folder, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
