"""Streaming jobs: price upserts, name refreshes and visits driven by landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmart.jobs.prices import UPSERT_FETCHED_PRICES_SQL, stored_prices
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.tables import stream_source_path
from sessionmart.streaming.name_refresh import stream_full_refresh
from sessionmart.streaming.price_upsert import stream_upsert
from sessionmart.streaming.visits import stream_visits

STREAMED_PRICE_UPSERT_SQL = UPSERT_FETCHED_PRICES_SQL

STREAMED_VISITS_SQL = """
WITH marked AS (
  SELECT user_id, ts, event_id,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, visit"""


def streamed_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table after streaming every fetched batch into it."""
    ws = new_workspace(spark, "price_stream")
    table = stored_prices(spark, data_dir, ws)
    return stream_upsert(spark, stream_source_path(data_dir, "price_fetches"), table,
                         ws.table_root("stock_info"), f"{ws.root}/_checkpoints/price_upsert")


def streamed_name_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name_gender table after streaming every landed file through the refresh."""
    ws = new_workspace(spark, "name_stream")
    return stream_full_refresh(
        spark, stream_source_path(data_dir, "name_gender_files"), ws.table("name_gender"),
        ws.table("name_gender_quarantine"), ws.table("name_gender_applied"), ws.root,
        f"{ws.root}/_checkpoints/name_refresh")


def streamed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits, cut at pauses of 30 minutes, after streaming the event log into them."""
    ws = new_workspace(spark, "visit_stream")
    return stream_visits(spark, stream_source_path(data_dir, "events"), ws.table("visits"), ws.root,
                         f"{ws.root}/_checkpoints/visits")
