"""Texts that differ by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(texts: DataFrame, text: str) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct, non-empty values of column ``text``, one character inserted, deleted or replaced.

    Instead of comparing all texts, each is listed without one of its
    characters, for every place.  Two texts with a replaced character agree
    without it; a text with one more character agrees with the other text
    itself.  These are joined by hash and then compared as they are.
    """
    rows = texts.select(F.col(text).alias("a")).where("a != ''").distinct()
    without = F.transform(F.sequence(F.lit(1), F.length("a")), lambda i: F.struct(i.alias("at"), F.xxhash64(F.concat(
        F.substring("a", F.lit(1), i - 1), F.substring("a", i + 1, F.length("a")))).alias("left")))
    shorter = rows.select("a", F.inline(without))
    others = shorter.select(F.col("a").alias("b"), "at", "left")
    replaced = shorter.join(others, ["at", "left"]).where("a < b").select("a", "b")
    longer = shorter.select(F.col("a").alias("b"), "left").distinct()
    inserted = rows.withColumn("left", F.xxhash64("a")).join(longer, "left").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return replaced.unionByName(inserted).where(F.levenshtein("a", "b", 1) == 1)
