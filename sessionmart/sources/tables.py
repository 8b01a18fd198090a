"""Reading the input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Reads are lazy: Catalyst prunes unused columns and pushes filters into the
Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the catalog (or a temporary view) by name."""
    return spark.table(name)


SESSION_TABLES = ("user_session_channel", "session_timestamp", "session_transaction")


def session_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The channel, timestamp and transaction tables of the web shop's sessions."""
    return tuple(read_table(spark, data_dir, name) for name in SESSION_TABLES)


def catalog_session_tables(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three session tables from a catalog database (for example, stored bucketed by sessionid)."""
    return tuple(spark.table(f"{database}.{name}") for name in SESSION_TABLES)


def stream_source_path(data_dir: str, name: str) -> str:
    """A path for a file-stream source over table ``name``.

    A file stream needs a directory or a glob; the one-character class
    ``[t]`` turns the table's own path into a glob that matches just that
    file or folder, so new parts landed there are picked up as they come.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"
