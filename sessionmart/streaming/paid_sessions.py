"""Sessions joined with their payments while both arrive.

A session waits for payments for a limited time after its start.  Each
payment within that time gives a row as soon as both have arrived, in either
order; a session without any gives one row, without a payment, once its time
is up.  Spark then forgets both, so the state holds no more than the rows of
the waiting time and of the lateness allowed for.

"Now" is the latest time seen in the stream that lags behind, less the
lateness.  Rows that are older than this on arrival are dropped: the lateness
must cover how far out of order rows come.  State that outgrows the
executors' memory belongs in Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.plans.events import interval


def pair_payments(sessions: DataFrame, payments: DataFrame, wait: str = "1 day", lateness: str = "2 days") -> DataFrame:
    """Streams of ``sessions`` (sessionid, started_at) and ``payments`` (sessionid, paid_at, refunded, amount), paired.

    A payment counts from the start of its session until ``wait`` after it,
    both included.  Repeated rows pair repeatedly.  A session without a start
    time cannot be waited for and is left out; so is a payment without a time
    or a session.  Times up to the start of 1970, where Spark's watermarks
    begin, count as missing.
    """
    starts = sessions.where("started_at > timestamp_seconds(0)").withWatermark("started_at", lateness)
    paid = (payments.where("paid_at > timestamp_seconds(0)").withColumnRenamed("sessionid", "paid_session")
            .withWatermark("paid_at", lateness))
    in_time = (F.col("paid_at") >= F.col("started_at")) & (F.col("paid_at") <= F.col("started_at") + interval(wait))
    return (starts.join(paid, (F.col("sessionid") == F.col("paid_session")) & in_time, "left")
            .select("sessionid", "started_at", "paid_at", "refunded", "amount"))


def stream_paid_sessions(sessions: DataFrame, payments: DataFrame, target: str, checkpoint: str, wait: str = "1 day",
                         lateness: str = "2 days") -> DataFrame:
    """Add what can be told by now about the streamed sessions to the Parquet folder ``target``, then stop.

    The next call with the same ``checkpoint`` goes on where this one ended,
    however it ended; every row is written once.
    """
    query = (pair_payments(sessions, payments, wait, lateness).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    query.awaitTermination()
    return sessions.sparkSession.read.parquet(target)
