"""Full refresh of the name_gender table from a stream of landed CSV files.

Files may arrive in any order.  Each micro-batch:

1. parses and validates its files in place (``checked_files``);
2. adds malformed files not yet listed to the quarantine table, keyed by
   file name, so a replay lists each once;
3. finds its newest well-formed file by (fetched_at, file_name) and, only if
   that is newer than the file the table was last built from, replaces the
   table with its records and then records that file as applied.

Replacing is all or nothing (``staged_replace``).  If a batch stops between
the table and the marker, its replay applies the same file again, so a
restart from the checkpoint leaves the same table and quarantine.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.plans.loads import full_refresh
from sessionmart.schemas import NAME_GENDER, NAME_GENDER_FILES
from sessionmart.sinks.tables import create_table, staged_replace
from sessionmart.sources.csv_text import checked_files, csv_records

APPLIED = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
])


def stream_full_refresh(spark: SparkSession, source: str, table: str, quarantine: str,
                        applied: str, root: str, checkpoint: str,
                        *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``table`` equal to the newest well-formed file that has arrived under ``source``.

    ``quarantine`` lists malformed files; ``applied`` holds the file the
    table was built from.  All three tables live under ``root``.
    """
    for name, schema in ((table, NAME_GENDER), (quarantine, APPLIED), (applied, APPLIED)):
        create_table(spark, name, schema, f"{root}/{name.split('.')[-1]}")

    reader = spark.readStream.schema(NAME_GENDER_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Parsed once per micro-batch, used for the quarantine and the winner.
        checked = checked_files(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            listed = session.table(quarantine)
            malformed = (checked.where(~F.col("well_formed")).select("fetched_at", "file_name")
                         .join(listed.select("file_name"), "file_name", "left_anti")
                         .dropDuplicates(["file_name"]))
            if malformed.take(1):
                staged_replace(session, listed.unionByName(malformed), quarantine,
                               f"{root}/{quarantine.split('.')[-1]}")

            newest = (checked.where("well_formed")
                      .agg(F.max(F.struct("fetched_at", "file_name")).alias("v")).first()["v"])
            current = session.table(applied).agg(
                F.max(F.struct("fetched_at", "file_name")).alias("v")).first()["v"]
            if newest is None or (current is not None and tuple(newest) <= tuple(current)):
                return
            records = csv_records(batch.where(F.col("file_name") == F.lit(newest["file_name"])))
            full_refresh(session, records.select("name", "gender"), table,
                         f"{root}/{table.split('.')[-1]}")
            marker = session.createDataFrame([tuple(newest)], APPLIED)
            staged_replace(session, marker, applied, f"{root}/{applied.split('.')[-1]}")
        finally:
            checked.unpersist()

    query = (files.writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    # Micro-batches run in the query's own session; drop this session's
    # cached view of the table so it reads the version now current.
    spark.catalog.refreshTable(table)
    return spark.table(table)
