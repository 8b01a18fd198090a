"""Keep-latest upsert of price batches arriving as files.

New files under the source folder are read as a stream with a declared
schema; each micro-batch is upserted into the stored table with
``incremental_upsert`` (one shuffle on the key, then a staged replace).  The
version comes from the data (``fetched_at``), never from the clock, and the
merge is a per-key maximum, so a replayed micro-batch changes nothing and
late batches simply lose to newer versions: nothing is dropped for
lateness, and no watermark or state store is needed, since the state is the
table itself.  The checkpoint records which files were consumed, so a
restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmart.plans.loads import incremental_upsert, upsert_partitions
from sessionmart.schemas import PRICE_FETCHES
from sessionmart.sources.prices import stamped_prices


def stream_upsert(spark: SparkSession, source: str, table: str, table_root: str, checkpoint: str,
                  *, max_files_per_trigger: int | None = None,
                  partition_column: str | None = None) -> DataFrame:
    """Upsert every price file that has arrived under ``source`` into ``table``.

    Runs with ``availableNow``: consumes what is there in one or more
    micro-batches, then stops.  Each micro-batch replaces the whole table at
    once, or, with ``partition_column`` (the table then partitioned by it),
    only the partitions the micro-batch touches (``upsert_partitions``).
    Returns the stored table.
    """
    reader = spark.readStream.schema(PRICE_FETCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fetches = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = stamped_prices(batch)
        if partition_column:
            upsert_partitions(batch.sparkSession, rows, table, table_root, partition_column=partition_column)
        else:
            incremental_upsert(batch.sparkSession, rows, table, table_root)

    query = (fetches.writeStream
             .foreachBatch(upsert)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    # Micro-batches run in the query's own session; drop this session's
    # cached view of the table so it reads the version now current.
    spark.catalog.refreshTable(table)
    return spark.table(table)
