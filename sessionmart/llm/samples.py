"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, label: str, rows: int,
                    columns: list[str]) -> list[Row]:
    """At most ``rows`` labelled documents as (``columns``..., label), chosen and ordered by a hash of their key.

    A key labelled or stored more than once counts once.  Labels of other
    documents, and of those whose first column is null, take no place in the
    sample.  Only keys are ranked, so documents outside it are never moved.
    """
    usable = documents.where(F.col(columns[0]).isNotNull())
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("__key")).agg(F.max(label).alias("__label"))
              .join(usable.select(F.col(key).alias("__usable")).distinct(), F.col("__key") == F.col("__usable"), "left_semi")
              .orderBy(F.xxhash64("__key"), "__key").limit(rows))
    # The sampled keys are bounded by ``rows``, so every task can hold them.
    joined = usable.join(F.broadcast(chosen), usable[key] == F.col("__key"))
    once = joined.groupBy("__key", "__label").agg(F.min(F.struct(*columns)).alias("__row"))
    return once.orderBy(F.xxhash64("__key"), "__key").select("__row.*", "__label").collect()
