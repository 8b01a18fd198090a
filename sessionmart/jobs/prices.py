"""Price jobs: typed fetches, keep-latest selection, upserts and daily loads.

Jobs that write build their tables in a new workspace under the session's
shared folder; the stored price table starts as a copy of ``stock_info``
from the data folder, as the warehouse table would be before a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmart.functions.dates import load_timestamp, text_to_date
from sessionmart.operators.as_of import as_of_each_day
from sessionmart.operators.groups import asc_nulls_last, order_key
from sessionmart.operators.latest import latest_per_key, revisions
from sessionmart.plans import loads
from sessionmart.schemas import PRICE_KEYS, PRICE_TIES, PRICE_VERSION, STOCK_INFO
from sessionmart.sinks import tables
from sessionmart.sinks.workspace import Workspace, new_workspace
from sessionmart.sources.prices import PRICE_COLUMNS, read_price_history, stamped_prices
from sessionmart.sources.tables import read_table

_TYPED = """
typed AS (
  SELECT symbol, try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS date,
         open, high, low, close, volume, fetched_at, fetch_id
  FROM price_fetches)"""

_STAMPED = _TYPED + """,
stamped AS (
  SELECT symbol, date, open, high, low, close, volume, fetched_at AS created_date FROM typed)"""

_VERSION_ORDER = ("created_date DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, "
                  "high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST")


def _latest_sql(source: str) -> str:
    return f"""
SELECT symbol, date, open, high, low, close, volume, created_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY {_VERSION_ORDER}) AS rn
  FROM {source}) WHERE rn = 1"""


PRICE_HISTORY_SQL = f"WITH {_TYPED} SELECT * FROM typed"

FETCH_DATES_SQL = """
SELECT fetch_id, date AS date_text, try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS date
FROM price_fetches"""

PRICE_COLUMNS_SQL = """
SELECT date AS date_text, open, high, low, close, volume, fetched_at AS loadedAt FROM price_fetches"""

STORED_PLUS_FETCHED_SQL = f"""
WITH {_STAMPED}
SELECT symbol, date, open, high, low, close, volume, created_date FROM stock_info
UNION ALL SELECT * FROM stamped"""

REPORTED_PRICES_SQL = f"""
WITH {_STAMPED},
known AS (
  SELECT * FROM (SELECT * FROM stock_info UNION ALL SELECT * FROM stamped) WHERE created_date IS NOT NULL AND date IS NOT NULL),
seen AS (
  SELECT report_day, known.*, row_number() OVER (PARTITION BY report_day, symbol ORDER BY date DESC, {_VERSION_ORDER}) AS rn
  FROM (SELECT DISTINCT created_date::DATE AS report_day FROM known) JOIN known
    ON created_date::DATE <= report_day AND date <= report_day)
SELECT report_day, symbol, date, open, high, low, close, volume, created_date FROM seen WHERE rn = 1"""

LATEST_FETCHED_PRICES_SQL = f"WITH {_STAMPED} {_latest_sql('stamped')}"

UPSERT_FETCHED_PRICES_SQL = f"""
WITH {_STAMPED},
merged AS (SELECT symbol, date, open, high, low, close, volume, created_date FROM stock_info
           UNION ALL SELECT * FROM stamped)
{_latest_sql('merged')}"""

DAILY_PRICE_LOADS_SQL = UPSERT_FETCHED_PRICES_SQL

PRICE_VERSION_NUMBERS_SQL = f"""
WITH {_TYPED}
SELECT symbol, date, fetch_id, fetched_at, close,
       CAST(row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST,
            close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
            volume DESC NULLS LAST, fetch_id DESC) AS INTEGER) AS seq
FROM typed"""

_REPORT_ORDER = "PARTITION BY symbol, date ORDER BY fetched_at ASC NULLS LAST, fetch_id ASC"

FIRST_REPORTED_CLOSE_SQL = f"""
WITH {_TYPED}
SELECT symbol, date, fetch_id, close,
       first_value(close) OVER ({_REPORT_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS first_close
FROM typed"""

LAST_REPORTED_CLOSE_SQL = f"""
WITH {_TYPED}
SELECT symbol, date, fetch_id, close,
       last_value(close) OVER ({_REPORT_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS last_close
FROM typed"""

PRICE_REVISIONS_SQL = f"""
WITH {_STAMPED},
merged AS (SELECT symbol, date, open, high, low, close, volume, created_date FROM stock_info
           UNION ALL SELECT * FROM stamped),
versions AS (
  SELECT * FROM merged
  QUALIFY row_number() OVER (PARTITION BY symbol, date, created_date ORDER BY close DESC NULLS LAST,
          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row(open, high, low, close, volume) AS bar,
         lag(row(open, high, low, close, volume)) OVER w AS before, row_number() OVER w AS place
  FROM versions WINDOW w AS (PARTITION BY symbol, date ORDER BY created_date NULLS FIRST))
SELECT symbol, date, open, high, low, close, volume, created_date AS valid_from,
       lead(created_date) OVER (PARTITION BY symbol, date ORDER BY created_date NULLS FIRST) AS valid_to
FROM compared WHERE place = 1 OR bar IS DISTINCT FROM before"""

STAMPED_PRICE_RECORDS_SQL = f"""
WITH {_TYPED}
SELECT symbol, date, open, high, low, close, volume, TIMESTAMP '2023-07-07 00:00:00' AS created_date
FROM typed"""

LATEST_PRICE_COPY_SQL = _latest_sql("stock_info")

REBUILD_LATEST_SQL = _latest_sql("stock_info")

APPEND_LATEST_FETCHED_SQL = f"""
WITH {_STAMPED}
SELECT * FROM stock_info UNION ALL ({_latest_sql('stamped')})"""

CLEARED_PRICE_TABLE_SQL = "SELECT * FROM stock_info WHERE false"


def stored_prices(spark: SparkSession, data_dir: str, ws: Workspace, name: str = "stock_info") -> str:
    """Create table ``name`` in ``ws`` holding the rows of ``stock_info`` from ``data_dir``."""
    table = ws.table(name)
    tables.staged_replace(spark, read_table(spark, data_dir, "stock_info"), table,
                          ws.table_root(name), schema=STOCK_INFO)
    return table


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_fetches")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched price rows with the date text turned into a calendar date."""
    return read_price_history(_fetches(spark, data_dir))


def fetch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched row's date text and the calendar date it names (null if not a valid date)."""
    return _fetches(spark, data_dir).select(
        "fetch_id", F.col("date").alias("date_text"), text_to_date("date").alias("date"))


def price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked and renamed price columns; ``open`` is a column, not the text 'open'."""
    return _fetches(spark, data_dir).select(
        F.col("date").alias("date_text"), F.col("`open`"), "high", "low", "close", "volume",
        F.col("fetched_at").alias("loadedAt"))


def stored_plus_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price rows followed by every fetched row stamped with its load time; nothing is deduplicated."""
    stored = read_table(spark, data_dir, "stock_info")
    return stored.unionByName(stamped_prices(_fetches(spark, data_dir)))


def latest_fetched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest fetched bar per symbol and trading day, by load time, then the price columns."""
    return latest_per_key(stamped_prices(_fetches(spark, data_dir)), PRICE_KEYS, PRICE_VERSION, PRICE_TIES)


def _versions():
    # A trading day is in the batches of the 21 days that follow it, so each group is small enough for a window.
    return Window.partitionBy("symbol", "date")


def price_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each symbol and day numbered from newest to oldest."""
    history = price_history(spark, data_dir)
    order = [F.col("fetched_at").desc_nulls_last()] + \
            [F.col(c).desc_nulls_last() for c in PRICE_TIES] + [F.col("fetch_id").desc()]
    numbered = history.withColumn("seq", F.row_number().over(_versions().orderBy(*order)))
    return numbered.select("symbol", "date", "fetch_id", "fetched_at", "close", "seq")


def _report_key():
    return order_key(*asc_nulls_last("fetched_at"), F.col("fetch_id"))


def first_reported_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched bar with the close first reported for its symbol and day."""
    rows = price_history(spark, data_dir).select("symbol", "date", "fetch_id", "fetched_at", "close")
    out = rows.withColumn("first_close", F.min_by("close", _report_key()).over(_versions()))
    return out.select("symbol", "date", "fetch_id", "close", "first_close")


def last_reported_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched bar with the close last reported for its symbol and day (unstamped fetches count as latest)."""
    rows = price_history(spark, data_dir).select("symbol", "date", "fetch_id", "fetched_at", "close")
    out = rows.withColumn("last_close", F.max_by("close", _report_key()).over(_versions()))
    return out.select("symbol", "date", "fetch_id", "close", "last_close")


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of each stored or fetched daily bar, with the time span in which it was current."""
    return revisions(stored_plus_fetched(spark, data_dir), PRICE_KEYS, PRICE_VERSION, PRICE_TIES)


def batch_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched batch stamped with the current local time, read once for the run."""
    return _fetches(spark, data_dir).select("fetch_id").distinct() \
        .withColumn("loaded_at", load_timestamp())


def stamped_price_records(spark: SparkSession, data_dir: str,
                          loaded_at: dt.datetime = dt.datetime(2023, 7, 7)) -> DataFrame:
    """Fetched records appended to an empty price table under the load time ``loaded_at``."""
    ws = new_workspace(spark, "stamped_prices")
    table = ws.table("stock_info")
    tables.create_table(spark, table, STOCK_INFO, ws.table_root("stock_info"))
    records = read_price_history(_fetches(spark, data_dir)).select(*PRICE_COLUMNS)
    tables.append_stamped(records, table, loaded_at)
    return spark.table(table)


def upsert_fetched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fetched batches upserted into the stored price table."""
    ws = new_workspace(spark, "price_upsert")
    table = stored_prices(spark, data_dir, ws)
    return loads.incremental_upsert(spark, stamped_prices(_fetches(spark, data_dir)), table,
                                    ws.table_root("stock_info"))


def daily_price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table after the scheduled daily load has run over every pending batch."""
    ws = new_workspace(spark, "price_daily")
    table = stored_prices(spark, data_dir, ws)
    return loads.load_pending_batches(spark, _fetches(spark, data_dir), table, ws.table_root("stock_info"),
                                      ws.table("load_log"), ws.table_root("load_log"))


def latest_price_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table's newest row per key appended to a new, empty copy table."""
    ws = new_workspace(spark, "price_copy")
    source = stored_prices(spark, data_dir, ws)
    return loads.dedup_copy(spark, spark.table(source), ws.table("stock_info_copy"),
                            ws.table_root("stock_info_copy"))


def append_latest_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest fetched row per key appended, by position, to the stored price table."""
    ws = new_workspace(spark, "price_insert")
    table = stored_prices(spark, data_dir, ws)
    query = latest_per_key(stamped_prices(_fetches(spark, data_dir)), PRICE_KEYS, PRICE_VERSION, PRICE_TIES)
    tables.insert_select(query.select(*spark.table(table).columns), table)
    return spark.table(table)


def rebuild_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table rebuilt from its own rows, newest per key, swapped in whole."""
    ws = new_workspace(spark, "price_rebuild")
    table = stored_prices(spark, data_dir, ws)
    return loads.replace_with_latest(spark, table, ws.table_root("stock_info"))


def cleared_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table after removing all rows: empty, same columns."""
    ws = new_workspace(spark, "price_clear")
    table = stored_prices(spark, data_dir, ws)
    return tables.clear_table(spark, table, ws.table_root("stock_info"))


def default_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows appended without a load time take it from the column default."""
    ws = new_workspace(spark, "price_default")
    table = ws.table("stock_info")
    tables.create_table(spark, table, STOCK_INFO, ws.table_root("stock_info"),
                        defaults={"created_date": "localtimestamp()"})
    rows = read_table(spark, data_dir, "stock_info")
    tables.insert_with_defaults(spark, rows, table, [c for c in STOCK_INFO.names if c != "created_date"])
    return spark.table(table)


def reported_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price report of each past day on which prices were loaded: every symbol's newest bar as it was known then."""
    rows = stored_plus_fetched(spark, data_dir)
    return as_of_each_day(rows, "symbol", "date", PRICE_VERSION, PRICE_TIES)
