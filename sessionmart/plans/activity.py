"""Distinct users over moving periods, exactly and by stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.sinks.tables import create_table, staged_replace

SKETCHES = T.StructType([T.StructField("day", T.DateType()), T.StructField("channel", T.StringType()),
                         T.StructField("users", T.BinaryType())])
PRECISION = 14  # 2^14 registers: a sketch has 16 KB at most, and a standard error of 0.8 %


def active_days(channels: DataFrame, timestamps: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every timed session of a known user, with each calendar ``day`` on which it starts."""
    days = (timestamps.where(F.col("ts").isNotNull()).groupBy("sessionid")
            .agg(F.collect_set(F.col("ts").cast("date")).alias("days")))
    owners = channels.where(F.col("userid").isNotNull()).select("sessionid", *columns).distinct()
    return owners.join(days, "sessionid").select(*columns, F.explode("days").alias("day"))


def rolling_active_users(channels: DataFrame, timestamps: DataFrame, days: int = 30) -> DataFrame:
    """Users active on a ``day`` or one of the ``days - 1`` before it, for each day that has any.

    A user's active days are joined to intervals in which the user counts.
    What remains is one change per start and end of an interval, added up
    along the calendar: no row is repeated for every day it counts on.
    """
    active = active_days(channels, timestamps, "userid").distinct()
    by_user = Window.partitionBy("userid").orderBy("day")
    alone = lambda other: F.coalesce(F.abs(F.datediff(other.over(by_user), "day")) > days, F.lit(True))
    change = lambda day, users: F.struct(day.alias("day"), F.lit(users).alias("users"))
    changes = active.select("day", alone(F.lag("day")).alias("starts"), alone(F.lead("day")).alias("ends")).select(F.inline(
        F.filter(F.array(F.when(F.col("starts"), change(F.col("day"), 1)), F.when(F.col("ends"), change(F.date_add("day", days), -1))),
                 lambda c: c.isNotNull())))
    # At most one row per calendar day reaches this window.
    calendar = Window.orderBy("day")
    totals = changes.groupBy("day").agg(F.sum("users").alias("change")).select(
        "day", F.sum("change").over(calendar).alias("active_users"), F.lead("day").over(calendar).alias("until"))
    return totals.where("active_users > 0").select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "active_users")


def refresh_daily_sketches(spark: SparkSession, channels: DataFrame, timestamps: DataFrame, table: str, table_root: str,
                           first_day: str = "0001-01-01", last_day: str = "9999-12-31") -> DataFrame:
    """Store a summary of the distinct users of each day and channel, anew for the days from ``first_day`` to ``last_day``.

    A summary has a fixed size at most.  Summaries of any days and channels
    can be merged, and users that several of them stand for count once.
    """
    create_table(spark, table, SKETCHES, table_root)
    fresh = (active_days(channels, timestamps, "userid", "channel").where(F.col("day").between(first_day, last_day))
             .groupBy("day", "channel").agg(F.hll_sketch_agg("userid", PRECISION).alias("users")))
    others = spark.table(table).where(~F.col("day").between(first_day, last_day))
    return staged_replace(spark, others.unionByName(fresh), table, table_root)


def yearly_users(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users per year and channel, and per year over all channels, from stored summaries alone."""
    merged = (sketches.groupBy(F.year("day").alias("year"), "channel")
              .agg(F.hll_union_agg("users").alias("users")))
    users = lambda sketch: F.hll_sketch_estimate(sketch).cast("double").alias("users")
    every = merged.groupBy("year").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("year", F.lit("channel").alias("scope"), "channel", users("users")).unionByName(
        every.select("year", F.lit("all").alias("scope"), F.lit(None).cast("string").alias("channel"), users("users")))
