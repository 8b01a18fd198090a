"""Dealing out the comparisons within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_pairs(rows: DataFrame, by: list[str], key: str, tile_rows: int) -> DataFrame:
    """``rows`` repeated so that each pair of rows of a ``by`` group meets under one (``by``, ``low``, ``high``).

    A group of up to ``tile_rows`` rows is one tile.  A larger one is spread
    over tiles by a hash of ``key``; rows of tile ``i`` and ``j`` meet under
    ``low = i``, ``high = j`` with different values of ``side``.
    """
    crowded = (rows.groupBy(*by).count().where(F.col("count") > tile_rows)
               .select(*by, F.ceil(F.col("count") / tile_rows).alias("tiles")))
    return (rows.join(crowded, by, "left")
            .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64(key), "tiles"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .select(*rows.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    (F.col("own") > F.col("other")).cast("int").alias("side")))
