"""Loads into stored tables: full refresh and keep-latest upsert.

Both end in ``staged_replace``: the new contents are computed and written
apart from the table and swapped in only when complete, so a failed load
leaves the previous contents readable.  An upsert reads the stored rows and
the batch, keeps the newest version per key with one aggregate (a single
shuffle on the key), and writes the result as the next version.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.operators.latest import latest_per_key
from sessionmart.schemas import NAME_GENDER, PRICE_KEYS, PRICE_TIES, PRICE_VERSION, STOCK_INFO
from sessionmart.schemas import ddl
from sessionmart.sinks.tables import (append_rows, at_least, create_table, new_version_path,
                                       staged_replace, table_exists)
from sessionmart.sources.prices import stamped_prices

log = logging.getLogger(__name__)


def full_refresh(spark: SparkSession, records: DataFrame, table: str, table_root: str,
                 schema: T.StructType = NAME_GENDER) -> DataFrame:
    """Replace every row of ``table`` with ``records``, all or nothing.

    Duplicates are kept and nothing is merged with earlier contents; empty
    ``records`` leave an empty table.  Loading the same records again gives
    the same table.  The table is created if it is missing.
    """
    create_table(spark, table, schema, table_root)
    return staged_replace(spark, records, table, table_root)


def incremental_upsert(spark: SparkSession, batch: DataFrame, table: str, table_root: str, *,
                       keys: Sequence[str] = PRICE_KEYS, version: str = PRICE_VERSION,
                       ties: Sequence[str] = PRICE_TIES, loaded_at: dt.datetime | None = None,
                       schema: T.StructType = STOCK_INFO) -> DataFrame:
    """Add ``batch`` to ``table`` and keep the newest row per key.

    The batch is stamped with ``loaded_at`` in column ``version`` when given;
    otherwise it must carry its own version.  Over stored plus incoming rows
    the version rule of ``latest_per_key`` picks one whole row per key, so
    keys absent from the batch survive, stored duplicates collapse, and
    loading the same batch again changes nothing.  Batches commute: the
    result does not depend on their order.
    """
    if loaded_at is not None:
        batch = batch.withColumn(version, F.lit(loaded_at).cast("timestamp_ntz"))
    create_table(spark, table, schema, table_root)
    stored = spark.table(table)
    merged = latest_per_key(stored.unionByName(batch.select(*stored.columns)), keys, version, ties)
    return staged_replace(spark, merged, table, table_root)


def fetch_day(fetches: DataFrame) -> F.Column:
    return F.col("fetched_at").cast("date")


def daily_price_upsert(spark: SparkSession, fetches: DataFrame, table: str, table_root: str,
                       run_day: dt.date | None) -> DataFrame:
    """The scheduled daily load: upsert the price batches fetched on ``run_day``.

    ``run_day=None`` loads the batches without a load time; they lose to any
    stamped row of the same key.  Rerunning a day changes nothing, and days
    may be run again or resumed in any order with the same final table.
    """
    day = fetch_day(fetches)
    batch = fetches.where(day.isNull() if run_day is None else day == F.lit(run_day))
    return incremental_upsert(spark, stamped_prices(batch), table, table_root)


def load_price_days(spark: SparkSession, fetches: DataFrame, table: str, table_root: str,
                    through_day: dt.date | None = None, include_unstamped: bool = True) -> DataFrame:
    """Catch up: the effect of the daily load for every day up to ``through_day``, in one run.

    Keep-latest is a per-key maximum, so loading several days' batches in
    one upsert gives exactly the table that loading them day by day gives,
    while rewriting the table once instead of once per day.
    """
    day = fetch_day(fetches)
    wanted = F.lit(True) if through_day is None else (day <= F.lit(through_day))
    if include_unstamped:
        wanted = wanted | day.isNull()
    else:
        wanted = wanted & day.isNotNull()
    return incremental_upsert(spark, stamped_prices(fetches.where(wanted)), table, table_root)


def dedup_copy(spark: SparkSession, source: DataFrame, target: str, target_root: str, *,
               keys: Sequence[str] = PRICE_KEYS, version: str = PRICE_VERSION,
               ties: Sequence[str] = PRICE_TIES) -> DataFrame:
    """Append the newest row per key of ``source`` to ``target``.

    The target is created if missing and is never deduplicated itself: rows
    it already holds stay, and a second run appends every row again.
    """
    create_table(spark, target, source.schema, target_root)
    append_rows(latest_per_key(source, keys, version, ties), target)
    return spark.table(target)


def replace_with_latest(spark: SparkSession, table: str, table_root: str, *,
                        keys: Sequence[str] = PRICE_KEYS, version: str = PRICE_VERSION,
                        ties: Sequence[str] = PRICE_TIES, minimum_rows: int = 1) -> DataFrame:
    """Rebuild ``table`` from its own rows, keeping the newest per key.

    The new contents must hold at least ``minimum_rows`` rows; otherwise, or
    if anything fails, the old rows stay in place.
    """
    current = spark.table(table)
    latest = latest_per_key(current, keys, version, ties)
    return staged_replace(spark, latest, table, table_root,
                          checks=[at_least(minimum_rows, f"new contents of {table}")])


class MalformedFile(ValueError):
    """A landed CSV file has a record without exactly two fields."""


def refresh_from_file(spark: SparkSession, files: DataFrame, file_name: str, table: str,
                      table_root: str) -> DataFrame:
    """Full refresh of ``table`` with one landed CSV file of ``files``.

    The file's field counts are validated before anything is written; a
    malformed file raises ``MalformedFile`` and leaves the table unchanged.
    """
    from sessionmart.sources.csv_text import csv_line_report, csv_records

    one = files.where(F.col("file_name") == F.lit(file_name))
    bad = csv_line_report(one).limit(5).collect()
    if bad:
        raise MalformedFile(f"{file_name}: records without two fields: "
                            f"{[(r['record_no'], r['line']) for r in bad]}")
    return full_refresh(spark, csv_records(one).select("name", "gender"), table, table_root)


def check_landed_files(files: DataFrame, names: int = 20):
    """Parse every landed file once and tell the good from the bad.

    Returns (fetched_at, file_name) of the newest well-formed file or None,
    the number of malformed files, and the first ``names`` of their names.
    """
    from sessionmart.sources.csv_text import checked_files

    # Only the verdicts are kept, a short row per file, for the two questions below.
    checked = checked_files(files).select("file_name", "fetched_at", "well_formed").persist()
    try:
        found = checked.agg(F.max(F.when(F.col("well_formed"), F.struct("fetched_at", "file_name"))).alias("newest"),
                            F.count_if(~F.col("well_formed")).alias("malformed")).first()
        first = checked.where(~F.col("well_formed")).orderBy("file_name").limit(names).collect() if found["malformed"] else []
        return found["newest"], found["malformed"], [r["file_name"] for r in first]
    finally:
        checked.unpersist()


def refresh_from_files(spark: SparkSession, files: DataFrame, table: str, table_root: str) -> DataFrame:
    """Load every landed file in (fetched_at, file_name) order, each as a full refresh.

    Each well-formed file replaces the whole table and a malformed one
    changes nothing, so after the sequence the table holds the newest
    well-formed file's records.  That file is found with one distributed
    pass over all files and loaded once, instead of rewriting the table for
    every file; with no well-formed file the table is left empty.
    """
    from sessionmart.sources.csv_text import csv_records

    newest, malformed, names = check_landed_files(files)
    if malformed:
        log.warning("skipped %d malformed files: %s%s", malformed, ", ".join(names), ", ..." if malformed > len(names) else "")
    if newest is None:
        create_table(spark, table, NAME_GENDER, table_root)
        return spark.table(table)
    records = csv_records(files.where(F.col("file_name") == F.lit(newest["file_name"])))
    return full_refresh(spark, records.select("name", "gender"), table, table_root)


def refresh_from_csv_files(spark: SparkSession, paths: str | list[str], table: str,
                           table_root: str) -> DataFrame:
    """Full refresh of ``table`` from two-column CSV files on storage (each with a header line).

    The files are read with a declared schema in fail-fast mode while the new
    version is written, so a line with a wrong field count fails the load
    before the table is switched, and the table keeps its rows.
    """
    from sessionmart.sources.csv_text import read_landed_csv

    records = read_landed_csv(spark, paths).select("name", "gender")
    return full_refresh(spark, records, table, table_root)


LOAD_LOG = T.StructType([T.StructField("fetch_id", T.LongType())])


def load_pending_batches(spark: SparkSession, fetches: DataFrame, table: str, table_root: str,
                         log_table: str, log_root: str, through_day: dt.date | None = None) -> DataFrame:
    """The scheduled entry point: load every batch fetched up to ``through_day`` that is not yet in the load log.

    Batches are logged one by one, so one that lands after its day was loaded
    is picked up by the next run.  The pending ids are fixed in storage first;
    exactly those batches are loaded in one upsert and then logged.  If a run
    stops between the two, the next run loads them again, which changes
    nothing.  Batches without a load time belong to every day; they lose to
    any stamped row of the same key.  Returns the stored table.
    """
    create_table(spark, log_table, LOAD_LOG, log_root)
    create_table(spark, table, STOCK_INFO, table_root)
    day = fetch_day(fetches)
    wanted = F.lit(True) if through_day is None else (day.isNull() | (day <= F.lit(through_day)))
    path = new_version_path(f"{log_root.rstrip('/')}/_pending")
    (fetches.where(wanted).groupBy("fetch_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"),
                                                   F.count_if(F.col("fetched_at").isNull()).alias("unstamped"))
     .join(spark.table(log_table), "fetch_id", "left_anti").write.parquet(path))
    pending = spark.read.parquet(path)
    span = pending.agg(F.count("*").alias("batches"), F.min("first").alias("first"), F.max("last").alias("last"),
                       F.sum("unstamped").alias("unstamped")).first()
    if not span["batches"]:
        return spark.table(table)
    # As plain limits on a stored column these let the scan skip files that hold no pending batch.
    at = F.col("fetched_at")
    within = at.between(F.lit(span["first"]), F.lit(span["last"])) if span["first"] is not None else F.lit(False)
    if span["unstamped"]:
        within = within | at.isNull()
    batch = fetches.where(within).join(pending.select("fetch_id"), "fetch_id", "left_semi")
    result = incremental_upsert(spark, stamped_prices(batch), table, table_root)
    append_rows(pending.select("fetch_id"), log_table)
    return result


def upsert_partitions(spark: SparkSession, batch: DataFrame, table: str, table_root: str, *,
                      partition_column: str = "date", keys: Sequence[str] = PRICE_KEYS,
                      version: str = PRICE_VERSION, ties: Sequence[str] = PRICE_TIES,
                      schema: T.StructType = STOCK_INFO) -> DataFrame:
    """Keep-latest upsert that rewrites only the partitions a batch touches.

    For stored tables too large to rewrite per load.  ``table`` is
    partitioned by ``partition_column``, which must be part of ``keys``, so
    each key lives in one partition.  The stored rows of the touched
    partitions are read (the others are pruned by their values, collected
    from the batch: one per touched partition), merged with the batch by the
    version rule, written to a staging folder, and then swapped in with
    Spark's dynamic partition overwrite: every touched partition is replaced
    whole, untouched ones are not read or written.  Unlike
    ``incremental_upsert`` the swap is per partition, not all or nothing: if
    it stops midway some partitions hold the merge and others the old rows,
    each of them consistent, and running the same load again completes it.
    """
    if partition_column not in keys:
        raise ValueError(f"partition column {partition_column!r} must be one of the keys {list(keys)}")
    if not table_exists(spark, table):
        columns = [f for f in schema.fields if f.name != partition_column]
        part = schema[partition_column]
        spark.sql(f"CREATE TABLE {table} ({ddl(T.StructType(columns + [part]))}) USING parquet "
                  f"PARTITIONED BY (`{partition_column}`) LOCATION '{new_version_path(table_root)}'")
    stored = spark.table(table)
    # One value per touched partition (a day for each date the batch holds):
    # as literals they let the scan prune every other partition at planning.
    touched = [r[0] for r in batch.select(partition_column).distinct().collect()]
    part = F.col(partition_column)
    wanted = part.isin([v for v in touched if v is not None])
    if any(v is None for v in touched):
        wanted = wanted | part.isNull()
    current = stored.where(wanted)
    merged = latest_per_key(current.unionByName(batch.select(*stored.columns)), keys, version, ties)
    staging = new_version_path(f"{table_root.rstrip('/')}/_staging")
    merged.select(*stored.columns).write.partitionBy(partition_column).parquet(staging)
    staged = spark.read.schema(stored.schema).parquet(staging).select(*stored.columns)
    location = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                .where(F.col("col_name") == "Location").first()["data_type"])
    # Dynamic mode replaces exactly the partitions present in the staged rows.
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(location))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)
