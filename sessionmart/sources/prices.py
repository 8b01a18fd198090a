"""Daily price bars as fetched from the market-data service.

Each fetch is one batch: a symbol's recent trading days, stamped with the
time it was loaded.  Later batches revise earlier values, so the same
(symbol, date) appears in many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.dates import text_to_date

PRICE_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")


def read_price_history(fetches: DataFrame) -> DataFrame:
    """Typed price rows: ``date`` becomes the calendar date of its text.

    One row per fetched row, repeats kept; the prices, ``fetched_at`` and
    ``fetch_id`` are copied unchanged.
    """
    return fetches.select(
        "symbol",
        text_to_date("date").alias("date"),
        "open", "high", "low", "close", "volume",
        "fetched_at", "fetch_id",
    )


def stamped_prices(fetches: DataFrame) -> DataFrame:
    """Price rows in the stored table's shape, versioned by their batch's load time."""
    return read_price_history(fetches).select(
        *PRICE_COLUMNS, F.col("fetched_at").alias("created_date"))


def newest_batches(fetches: DataFrame) -> DataFrame:
    """Rows of each symbol's newest fetch: greatest ``fetched_at`` (null lowest), then ``fetch_id``.

    The newest batch of a symbol is found with aggregates (per batch, then per
    symbol) and its rows are picked by joining on (symbol, fetch_id), so the
    rows of a busy symbol spread over its batches instead of one task.  A
    batch is its fetch_id: all of its rows belong to it, whatever their stamp.
    """
    batches = fetches.groupBy("symbol", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    newest = batches.groupBy("symbol").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("newest")
    ).select("symbol", F.col("newest.fetch_id").alias("fetch_id"))
    return fetches.join(newest, ["symbol", "fetch_id"], "left_semi")
