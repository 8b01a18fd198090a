"""Table lifecycle on plain Parquet tables: create, drop, clear, append,
snapshot and staged replace.

Every table is a catalog entry that points at one directory of Parquet
files, its current *version*.  Contents are replaced by writing a complete
new version directory next to the old ones, checking it, and then moving the
pointer with ``ALTER TABLE ... SET LOCATION``, a single catalog update.  So:

* a failed computation, write or check leaves the old rows readable in full
  (overwriting a table in place would leave it empty or partial);
* a table can be rebuilt from its own rows, since the old version is never
  written to while it is read;
* nothing is ever deleted: dropping a table removes only its catalog entry
  and earlier versions stay on storage until an operator removes them.

One writer per table at a time.  Appends add files to the current version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.schemas import ddl


class CheckFailed(RuntimeError):
    """A staged result failed a check; the table was left unchanged."""


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def new_version_path(table_root: str) -> str:
    """A fresh directory for the next version of a table."""
    return f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"


def create_table(spark: SparkSession, name: str, schema: T.StructType, table_root: str,
                 defaults: dict[str, str] | None = None, replace: bool = False) -> bool:
    """Create table ``name`` with ``schema`` if it is missing; True if it was created.

    With ``replace`` an existing table is dropped first.

    ``defaults`` maps a column to a SQL default expression, for example
    ``{"created_date": "localtimestamp()"}``: an insert that leaves the
    column out stores the value of the expression.
    """
    if replace:
        drop_table(spark, name)
    if table_exists(spark, name):
        return False
    columns = []
    for field in schema.fields:
        column = f"`{field.name}` {field.dataType.simpleString()}"
        if defaults and field.name in defaults:
            column += f" DEFAULT {defaults[field.name]}"
        columns.append(column)
    location = new_version_path(table_root)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) "
              f"USING parquet LOCATION '{location}'")
    return True


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop table ``name`` if it exists; True if it existed.  Files are kept."""
    existed = table_exists(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by name."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.mode("append").format("parquet").saveAsTable(name)


def append_stamped(df: DataFrame, name: str, loaded_at: datetime, column: str = "created_date") -> None:
    """Append ``df`` with ``column`` set to ``loaded_at`` in every row."""
    stamped = df.withColumn(column, F.lit(loaded_at).cast("timestamp_ntz"))
    append_rows(stamped, name)


def insert_select(df: DataFrame, name: str) -> None:
    """Append a query's result to table ``name``, binding columns by position."""
    df.write.insertInto(name)


def insert_with_defaults(spark: SparkSession, df: DataFrame, name: str, columns: Sequence[str]) -> None:
    """Append ``df`` giving only ``columns``; the others take their defaults.

    One ``INSERT INTO name (columns) SELECT ...`` statement, so a default
    such as ``localtimestamp()`` is read once for all rows.
    """
    view = f"__insert_{uuid.uuid4().hex[:12]}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _write_version(df: DataFrame, schema: T.StructType, table_root: str) -> tuple[str, DataFrame]:
    path = new_version_path(table_root)
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(path)
    return path, df.sparkSession.read.schema(schema).parquet(path)


def staged_replace(spark: SparkSession, df: DataFrame, name: str, table_root: str,
                   checks: Sequence[Callable[[DataFrame], None]] = (),
                   schema: T.StructType | None = None) -> DataFrame:
    """Replace the contents of table ``name`` with ``df``, all or nothing.

    ``df`` is written to a fresh directory under ``table_root``; each check
    is then called with the staged rows and may raise.  Only if all pass does
    the table switch to the new directory.  If the table is missing it is
    created there, with ``schema`` or else ``df``'s schema.  ``df`` may read
    the table itself.  Returns the table as now stored.
    """
    if table_exists(spark, name):
        schema = spark.table(name).schema
    elif schema is None:
        schema = df.schema
    path, staged = _write_version(df, schema, table_root)
    for check in checks:
        check(staged)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that table ``name`` points at."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location")
    return described.first()["data_type"].rstrip("/")


def unused_versions(spark: SparkSession, name: str, table_root: str) -> list[str]:
    """Version folders under ``table_root`` that table ``name`` no longer points at, for an operator to review.

    Nothing is removed.  A snapshot or a running query may still read one.
    """
    current = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location")
               .first()["data_type"].rstrip("/").rsplit("/", 1)[-1])
    root = spark._jvm.org.apache.hadoop.fs.Path(table_root)
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    return sorted(f.getPath().toString() for f in found
                  if f.getPath().getName().startswith("v-") and f.getPath().getName() != current)


def clear_table(spark: SparkSession, name: str, table_root: str) -> DataFrame:
    """Remove all rows of table ``name`` and keep its schema (a switch to an empty version)."""
    empty = spark.createDataFrame([], spark.table(name).schema)
    return staged_replace(spark, empty, name, table_root)


def snapshot_table(spark: SparkSession, name: str, snapshot: str, table_root: str) -> DataFrame:
    """Copy table ``name`` into a new table ``snapshot`` that later changes do not touch."""
    source = spark.table(name)
    path, _ = _write_version(source, source.schema, table_root)
    spark.sql(f"CREATE TABLE {snapshot} ({ddl(source.schema)}) USING parquet LOCATION '{path}'")
    return spark.table(snapshot)


def at_least(minimum: int, what: str = "staged result") -> Callable[[DataFrame], None]:
    """A check that the staged rows number at least ``minimum``."""
    def check(staged: DataFrame) -> None:
        observed = staged.count()
        if observed < minimum:
            raise CheckFailed(f"{what} holds {observed} rows, fewer than {minimum}")
    return check


def store_bucketed(df: DataFrame, name: str, location: str, buckets: int, key: str = "sessionid") -> DataFrame:
    """Store ``df`` as table ``name`` at ``location``, hashed into ``buckets`` by ``key``.

    Tables bucketed alike on the join key are read already partitioned by it:
    joins and per-key aggregates over them need no shuffle.  Choose
    ``buckets`` so one bucket is a comfortable task (a few hundred MB).  All
    rows of one key share a bucket, so a key repeated very often makes that
    bucket's task large; without bucketing those copies are combined inside
    every map task before the shuffle instead.
    """
    (df.write.bucketBy(buckets, key).sortBy(key)
     .option("path", location).format("parquet").saveAsTable(name))
    return df.sparkSession.table(name)
