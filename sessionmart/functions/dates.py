"""Date and time expressions.

Timestamps are ``TIMESTAMP_NTZ`` (wall-clock values without a zone), so none
of these shift by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column | str) -> Column:
    """Year and month of a timestamp as ``yyyy-MM`` text; null for null.

    The pattern letters are Spark's: ``mm`` would be minutes and ``YYYY`` the
    week-based year, so the label is always built from ``yyyy-MM``.
    """
    return F.date_format(ts, "yyyy-MM")


def format_timestamp(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text; fractions are dropped."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def text_to_date(text: Column | str) -> Column:
    """The calendar date written in the first ten characters of date-time text.

    ``2023-07-05 00:00:00`` becomes 2023-07-05.  Text that is not a valid date
    gives null instead of failing the query.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def calendar_day(ts: Column | str) -> Column:
    """The wall-clock date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def load_timestamp() -> Column:
    """The current local wall-clock time, read once per query."""
    return F.localtimestamp()
