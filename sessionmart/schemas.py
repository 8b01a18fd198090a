"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)

USER_SESSION_CHANNEL = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("sessionid", T.StringType()),
    T.StructField("channel", T.StringType()),
])

SESSION_TIMESTAMP = T.StructType([
    T.StructField("sessionid", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

SESSION_TRANSACTION = T.StructType([
    T.StructField("sessionid", T.StringType()),
    T.StructField("refunded", T.BooleanType()),
    T.StructField("amount", MONEY),
])

NAME_GENDER_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

NAME_GENDER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRICE_FETCHES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()),
])

STOCK_INFO = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

NPS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("score", T.ShortType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Key and version rule of the stored price table: the newest load wins the
# whole row; equal load times fall to the larger prices, then the volume.
PRICE_KEYS = ("symbol", "date")
PRICE_VERSION = "created_date"
PRICE_TIES = ("close", "open", "high", "low", "volume")


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as SQL DDL, with every name quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
