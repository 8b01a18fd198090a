"""Plan shape: no row-at-a-time Python, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from sessionmart.jobs import prices, sessions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sessions.first_last_channel, sessions.gross_revenue_by_user, sessions.monthly_channel_revenue,
    sessions.monthly_active_users, sessions.sessions_with_last_channel, sessions.join_left_chain,
    prices.latest_fetched_prices,
])
def test_no_python_or_cartesian(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "Expand", "Window"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(sessions.monthly_active_users(spark, sf0001))
    assert "ReadSchema: struct<sessionid:string,ts:timestamp_ntz>" in text
    assert "ReadSchema: struct<userid:bigint,sessionid:string>" in text


def test_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    text = plan_text(sessions.join_left_chain(spark, sf0001).where(F.col("channel") == "Email"))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,Email)" in text


def test_keep_latest_is_one_aggregate(spark, sf0001):
    text = plan_text(prices.latest_fetched_prices(spark, sf0001))
    assert text.count("Exchange hashpartitioning") == 1


@pytest.fixture()
def small_skew_settings(spark):
    """Sort-merge joins only, and partitions of this test's size count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_group_join_back_is_split(spark, small_skew_settings):
    """A group holding half the rows is split over several tasks when its values are joined back."""
    from pyspark.sql import functions as F

    from sessionmart.operators.groups import attach_group_values

    # Hashed ids keep the rows incompressible, so shuffle sizes show the skew.
    rows = spark.range(200000).select(
        F.when(F.col("id") % 2 == 0, F.lit(100)).otherwise(F.col("id") % 5000).alias("userid"),
        F.sha2(F.col("id").cast("string"), 256).alias("channel"))
    out = attach_group_values(rows, ["userid"], {"last": F.max("channel")})
    hot = rows.where("userid = 100").agg(F.max("channel")).collect()[0][0]
    got = out.collect()
    assert {r.last for r in got if r.userid == 100} == {hot}
    assert len(got) == 200000
    assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()


def test_hot_session_of_the_flat_join_is_split(spark, small_skew_settings):
    """A session holding half the channel rows is split over several tasks."""
    from pyspark.sql import functions as F

    from sessionmart.operators.sessions import join_left_chain

    session = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("sessionid")
    channels = spark.range(200000).select(F.col("id").alias("userid"), session, F.sha2(F.col("id").cast("string"), 256).alias("channel"))
    timestamps = spark.range(200000).select(F.col("id").cast("string").alias("sessionid"), F.lit("2024-01-01").cast("timestamp_ntz").alias("ts"))
    timestamps = timestamps.unionByName(spark.range(1).select(F.lit("hot").alias("sessionid"), F.lit("2024-01-02").cast("timestamp_ntz").alias("ts")))
    payments = timestamps.select("sessionid", F.lit(False).alias("refunded"), F.lit(1).cast("decimal(18,2)").alias("amount"))
    out = join_left_chain(channels, timestamps, payments)
    got = out.collect()
    assert len(got) == 200000 and all(r.amount == 1 for r in got)
    assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sessions.gross_revenue_by_user, sessions.monthly_channel_revenue,
                                 sessions.first_last_channel, sessions.monthly_active_users])
def test_channel_rows_collapse_before_the_shuffle(spark, sf0001, job):
    import re

    text = plan_text(job(spark, sf0001))
    partial = re.search(r"HashAggregate\(keys=\[sessionid#\d+, userid#\d+L?(, channel#\d+)?\], "
                        r"functions=\[(partial_count\(1\))?\]", text)
    assert partial, text


@pytest.mark.parametrize("job", [prices.price_version_numbers, prices.first_reported_close, prices.last_reported_close])
def test_price_versions_take_one_scan_and_one_shuffle(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert text.count("FileScan") == 1 and text.count("Exchange") == 1, text
    assert "Python" not in text and "MapInArrow" not in text
