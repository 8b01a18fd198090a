"""What a report would have shown on each past day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_each_day(df: DataFrame, key: str, date: str, version: str, ties: Sequence[str], day: str = "report_day") -> DataFrame:
    """Per ``day`` on which any row was loaded, and ``key``, the row with the newest ``date`` that was known then.

    ``version`` is a row's load time.  A report knows the rows loaded by the
    end of its day whose date isn't later; of several versions of a date the
    greatest counts, then the greatest ``ties``, nulls lowest.  Rows without a
    date or version are left out.

    A row becomes known once, and newer rows only ever replace older ones.  So
    per key and day the best new row is enough, carried forward as a running
    maximum: what is sorted per key is bounded by the calendar.
    """
    known = df.where(F.col(date).isNotNull() & F.col(version).isNotNull())
    loaded = F.col(version).cast("date")
    rest = [c for c in df.columns if c not in (key, date, version, *ties)]
    best = F.max(F.struct(date, version, *ties, *rest))
    in_order = Window.partitionBy("__key").orderBy("__since")
    daily = known.groupBy(F.col(key).alias("__key"), F.greatest(loaded, date).alias("__since")).agg(best.alias("__new"))
    current = daily.select("__key", "__since", F.max("__new").over(in_order).alias("__row"), F.lead("__since").over(in_order).alias("__next"))
    days = known.select(loaded.alias(day)).distinct()
    last = days.agg(F.max(day)).first()[0]
    until = F.least(F.date_sub("__next", 1), F.lit(last))
    return (current.where(F.col("__since") <= F.lit(last)).withColumn(day, F.explode(F.sequence("__since", until)))
            .join(days, day).select(day, F.col("__key").alias(key), "__row.*").select(day, *df.columns))
