"""Monthly revenue per channel, kept up to date as rows of the session tables arrive.

Rows arrive in loads, and a load may complete sessions of earlier ones: a late
start time moves a session from the null month to its own.  So each load

1. takes the sessions it has rows of, and works out their share of the revenue
   report twice: from the rows that had arrived before, and with its own;
2. logs the difference, per month, channel and user, as amounts and counts to
   be added.  Sessions without new rows are never worked out again;
3. sums the log over the (month, channel) groups in which anything changed,
   and replaces these groups' rows of the stored table.

Users are counted right because the log has the number of rows behind each: a
user whose rows have all moved away sums to zero.

The rows of all loads are kept in three tables bucketed by session and named
after the report's (``ARRIVED``), so each row is dealt out by session only once,
when it arrives.  Later loads find the rows of their sessions in place.

A load writes its part of the log, the list of loads applied so far, and the
table's new contents into one new folder.  The table then switches to it in a
single catalog update, so a load counts as a whole or not at all: one that is
already on the list changes nothing, and arrived rows count only once their
load is on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.functions.numeric import round_half_up_ratio
from sessionmart.operators.sessions import fact_measures, session_parts
from sessionmart.schemas import MONEY_TOTAL, SESSION_TIMESTAMP, SESSION_TRANSACTION, USER_SESSION_CHANNEL, ddl
from sessionmart.sinks.tables import new_version_path, table_exists, table_location

GROUP = ["yearMonth", "channel"]
MEASURES = ["rows", "paid_rows", "gross", "gross_rows", "net", "net_rows"]
TABLES = (USER_SESSION_CHANNEL, SESSION_TIMESTAMP, SESSION_TRANSACTION)

REVENUE = T.StructType([
    T.StructField("yearMonth", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("uniqueUsers", T.LongType()), T.StructField("paidUsers", T.LongType()),
    T.StructField("conversionRate", T.DoubleType()), T.StructField("grossRevenue", MONEY_TOTAL),
    T.StructField("netRevenue", MONEY_TOTAL)])
LOADS = "load_id string, folder string"
# What has arrived, as ``session_parts`` combines it.
ARRIVED = {"channels": "sessionid string, userid bigint, channel string, channel_rows bigint",
           "starts": "sessionid string, month string, ts_rows bigint",
           "payments": "sessionid string, amount_sum decimal(28,2), net_sum decimal(28,2), amount_rows bigint"}


def _same_group(a: DataFrame, b: DataFrame) -> Column:
    return a["yearMonth"].eqNullSafe(b["yearMonth"]) & a["channel"].eqNullSafe(b["channel"])


def user_measures(facts: DataFrame) -> DataFrame:
    """What each user adds to each month and channel, as sums and counts, over ``session_facts`` with a ``sign`` of 1 or -1."""
    money = lambda c: F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0)).cast("decimal(38,2)")
    rows = lambda counted: F.coalesce(F.sum(F.when(counted, F.col("sign"))), F.lit(0)).cast("long")
    made = {"rows": rows(F.lit(True)), "paid_rows": rows(F.col("paid")), "gross": money("gross"), "gross_rows": rows(F.col("gross").isNotNull()),
            "net": money("net"), "net_rows": rows(F.col("net").isNotNull())}
    return facts.groupBy(F.col("month").alias("yearMonth"), "channel", "userid").agg(*[made[m].alias(m) for m in MEASURES])


def revenue_of(measures: DataFrame) -> DataFrame:
    """The revenue report of summed user measures; groups and users whose rows are all taken away don't count."""
    users = measures.groupBy(*GROUP, "userid").agg(*[F.sum(m).alias(m) for m in MEASURES]).where("rows > 0")
    some = lambda total, rows: F.when(F.sum(rows) > 0, F.sum(total)).cast(MONEY_TOTAL)
    return (users.groupBy(*GROUP).agg(
        F.count("userid").alias("uniqueUsers"), F.count(F.when(F.col("paid_rows") > 0, F.col("userid"))).alias("paidUsers"),
        some("gross", "gross_rows").alias("grossRevenue"), some("net", "net_rows").alias("netRevenue"))
        .withColumn("conversionRate", round_half_up_ratio("paidUsers", "uniqueUsers")).select(*REVENUE.names))


def _store_arrived(spark: SparkSession, load: str, rows: Sequence[DataFrame], table: str, table_root: str, buckets: int) -> None:
    """Add a load's rows, combined per session, to the tables of all that has arrived."""
    typed = [df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) for df, schema in zip(rows, TABLES)]
    for (name, columns), part in zip(ARRIVED.items(), session_parts(*typed, by_month=True)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_{name} ({columns}, load string) USING parquet OPTIONS (compression 'zstd') "
                  f"PARTITIONED BY (load) CLUSTERED BY (sessionid) INTO {buckets} BUCKETS LOCATION '{table_root}/{name}'")
        # Copies are combined before the rows are dealt out by session, so a session stored very often stays small.
        (part.repartition(buckets, "sessionid").withColumn("load", F.lit(load))
         .select(*spark.table(f"{table}_{name}").columns).write.insertInto(f"{table}_{name}"))


def revenue_difference(spark: SparkSession, load: str, earlier: Sequence[str], table: str) -> DataFrame:
    """User measures to add to the report of the ``earlier`` loads once ``load`` joins them.

    What has arrived is read bucketed by session, so that sessions are combined
    and joined where they are stored; only changed measures are shuffled.
    """
    def combined(name: str, keys: list[str], measures: list[str]) -> DataFrame:
        """Each measure with this load and (``_before``) without it; null where there are no rows."""
        rows = spark.table(f"{table}_{name}").where(F.col("load").isin(load, *earlier))
        before = [F.sum(F.when(F.col("load") != load, F.col(m))).alias(f"{m}_before") for m in measures]
        return rows.groupBy("sessionid", *keys).agg(*[F.sum(m).alias(m) for m in measures], *before,
                                                    F.max(F.col("load") == load).alias(f"new_{name}"))

    owners = combined("channels", ["userid", "channel"], ["channel_rows"])
    payments = combined("payments", [], ["amount_sum", "net_sum", "amount_rows"])
    start = lambda rows: F.when(F.col(rows).isNotNull(), F.struct("month", F.col(rows).alias("ts_rows")))
    # At most one entry per calendar month.
    starts = combined("starts", ["month"], ["ts_rows"]).groupBy("sessionid").agg(
        F.collect_list(start("ts_rows")).alias("starts"), F.collect_list(start("ts_rows_before")).alias("starts_before"),
        F.max("new_starts").alias("new_starts"))
    changed = (owners.join(starts, "sessionid", "left").join(payments, "sessionid", "left")
               .where("new_channels OR coalesce(new_starts, false) OR coalesce(new_payments, false)"))

    parts = ["channel_rows", "starts", "amount_sum", "net_sum", "amount_rows"]
    states = F.array(F.struct(F.lit(1).alias("sign"), *parts),
                     F.struct(F.lit(-1).alias("sign"), *[F.col(f"{c}_before").alias(c) for c in parts]))
    rows = changed.select("userid", "channel", F.inline(states)).where("channel_rows IS NOT NULL")
    # Payments reach a session only through its start.
    timed = rows.select("*", F.inline_outer("starts")).withColumns(
        {c: F.when(F.col("ts_rows").isNotNull(), F.col(c)) for c in ("amount_sum", "net_sum", "amount_rows")})
    facts = timed.select("userid", "channel", "month", "sign", *fact_measures())
    return user_measures(facts).where(" OR ".join(f"{m} != 0" for m in MEASURES))


def apply_load(spark: SparkSession, load_id: str, channels: DataFrame, timestamps: DataFrame, transactions: DataFrame,
               table: str, table_root: str, buckets: int = 48) -> DataFrame:
    """Add a load's rows to the revenue report stored as ``table``, which is created with the first load.

    ``load_id`` names the load for good: applying it again changes nothing.
    Loads may come in any order and split the rows in any way; one writer at a
    time.  What has arrived is kept in ``buckets`` buckets, set by the first
    load: one of them should be a comfortable task.  Returns the stored table, equal to ``monthly_channel_revenue`` over
    all rows that have arrived.
    """
    exists = table_exists(spark, table)
    state = table_location(spark, table).rsplit("/", 1)[0] if exists else None
    # One entry per load; its folder's name also marks the rows that arrived with it.
    loads = [tuple(r) for r in spark.read.schema(LOADS).parquet(f"{state}/applied").collect()] if exists else []
    if load_id in [name for name, _ in loads]:
        return spark.table(table)

    folder = new_version_path(table_root)
    load, earlier = folder.rsplit("/", 1)[-1], [f.rsplit("/", 1)[-1] for _, f in loads]
    _store_arrived(spark, load, (channels, timestamps, transactions), table, table_root, buckets)
    difference = revenue_difference(spark, load, earlier, table)
    # Sorted by month, so that later loads skip the files' parts with other months.
    difference.sortWithinPartitions(*GROUP).write.parquet(f"{folder}/changes")

    loads.append((load_id, folder))
    changes = spark.read.schema(difference.schema).parquet(*[f"{f}/changes" for _, f in loads])
    touched = spark.read.schema(difference.schema).parquet(f"{folder}/changes").select(*GROUP).distinct()
    months = [r[0] for r in touched.select("yearMonth").distinct().collect()]  # calendar months
    wanted = changes.where(F.col("yearMonth").isin([m for m in months if m is not None]) | F.col("yearMonth").isNull())
    result = revenue_of(wanted.join(touched, _same_group(wanted, touched), "left_semi"))
    if exists:
        current = spark.table(table)
        result = result.unionByName(current.join(touched, _same_group(current, touched), "left_anti"))
    result.write.parquet(f"{folder}/revenue")
    spark.createDataFrame(loads, LOADS).coalesce(1).write.parquet(f"{folder}/applied")

    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}/revenue'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} ({ddl(REVENUE)}) USING parquet LOCATION '{folder}/revenue'")
    return spark.table(table)
