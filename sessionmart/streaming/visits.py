"""Visits kept up to date while the event log arrives.

Events may arrive in any order and however late: nothing is dropped, so there
is no watermark.  Each micro-batch

1. appends its events to those that have arrived;
2. finds the stored visits that its events may extend or join: of each user in
   it, those between a pause before the first and a pause after the last new event;
3. works out these visits anew from their events, and replaces them in the
   stored table, all at once.

A micro-batch that runs twice adds events which are there already, and repeated
events change no visit.  So a restart from the checkpoint loses nothing and
counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.plans.events import PAUSE, interval, visits
from sessionmart.schemas import EVENTS
from sessionmart.sinks.tables import create_table, staged_replace

VISITS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("visit_start", T.TimestampNTZType()),
    T.StructField("visit_end", T.TimestampNTZType()), T.StructField("events", T.LongType())])
ARRIVED = "user_id long, ts timestamp_ntz, event_id long"


def update_visits(new: DataFrame, table: str, root: str, pause: str = PAUSE) -> DataFrame:
    """Add ``new`` events to the stored visits."""
    spark = new.sparkSession
    new.select("user_id", "ts", "event_id").where("user_id IS NOT NULL AND ts IS NOT NULL").distinct().write.mode(
        "append").parquet(f"{root}/arrived")
    stored, arrived = spark.table(table), spark.read.schema(ARRIVED).parquet(f"{root}/arrived")
    reach = new.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("ts").alias("first_new"), F.max("ts").alias("last_new"))
    affected = stored.join(reach, "user_id").where(
        (F.col("visit_end") > F.col("first_new") - interval(pause)) & (F.col("visit_start") < F.col("last_new") + interval(pause)))
    spans = (reach.join(affected.groupBy("user_id").agg(F.min("visit_start").alias("first"), F.max("visit_end").alias("last")),
                        "user_id", "left")
             .select("user_id", F.least("first", "first_new").alias("first"), F.greatest("last", "last_new").alias("last")))
    events = arrived.join(spans, "user_id").where("ts BETWEEN first AND last").select(*arrived.columns)
    untouched = stored.join(affected.select("user_id", "visit_start"), ["user_id", "visit_start"], "left_anti")
    return staged_replace(spark, untouched.select(*stored.columns).unionByName(visits(events, pause)), table, f"{root}/visits")


def stream_visits(spark: SparkSession, source: str, table: str, root: str, checkpoint: str,
                  *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stored visits up to date with every event file that has arrived under ``source``, then stop."""
    create_table(spark, table, VISITS, f"{root}/visits")
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda batch, _: update_visits(batch, table, root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    spark.catalog.refreshTable(table)  # micro-batches run in a session of their own
    return spark.table(table)
