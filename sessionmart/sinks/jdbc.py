"""Appending rows to a table of an external database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_to_database(df: DataFrame, url: str, table: str, *, properties: dict[str, str] | None = None,
                       num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` of the database at ``url`` with bulk inserts.

    Each task writes its rows in batches of ``batch_size`` statements over
    its own connection; ``num_partitions`` caps how many connections write
    at once.  A task that fails is retried by Spark, so the table should
    tolerate repeated rows or be deduplicated after the load.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
