"""Checks of declared keys that the storage format cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows that break a not-null primary key on ``key``.

    One row per repeated key value with its ``row_count``, and one row with a
    null key counting the rows whose key is null.  Empty when the key holds.
    """
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col(key).isNull() | (F.col("row_count") > 1)))
