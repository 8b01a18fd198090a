"""Keep the newest version of each key.

The version rule: per key, the whole row with the greatest version wins; a
null version is lower than any value; equal versions fall to the tie-break
columns in order, again with null lowest; rows equal in all of these are
identical and collapse to one.

This is a single aggregate, ``max(struct(version, *ties, *rest))`` per key.
Struct ordering compares field by field with null lowest, which is exactly
the rule.  Being an aggregate, it reduces each key inside every map task
before the shuffle, so a key with very many versions never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   ties: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the newest by ``version``, then ``ties``, nulls lowest."""
    keys, ties = list(keys), list(ties)
    rest = [c for c in df.columns if c not in keys and c != version and c not in ties]
    ranked = F.struct(*[F.col(c) for c in [version, *ties, *rest]])
    return (df.groupBy(*keys)
            .agg(F.max(ranked).alias("_latest"))
            .select(*keys, "_latest.*")
            .select(*df.columns))


def revisions(df: DataFrame, keys: Sequence[str], version: str, values: Sequence[str]) -> DataFrame:
    """Every change of a key's ``values``, current from ``valid_from`` until ``valid_to`` (null: still).

    Of rows with equal keys and version, the one with the greatest values
    counts, nulls lowest.  A version that repeats the values before it is no
    revision.  A null version is the oldest.  The last revision is what
    ``latest_per_key`` returns.

    A key's versions are sorted in one task, so they should be few per key.
    """
    keys, values = list(keys), list(values)
    in_order = Window.partitionBy(*keys).orderBy(F.col(version).asc_nulls_first())
    # Partitioned by the keys alone, the rows serve the aggregate and both windows with one shuffle.
    versions = df.repartition(*keys).groupBy(*keys, version).agg(F.max(F.struct(*values)).alias("_values"))
    changed = ~F.col("_values").eqNullSafe(F.col("_before"))
    return (versions.withColumn("_before", F.lag("_values").over(in_order)).where(changed)
            .withColumn("valid_to", F.lead(version).over(in_order))
            .select(*[c for c in df.columns if c in keys], *[F.col("_values")[c].alias(c) for c in df.columns if c in values],
                    F.col(version).alias("valid_from"), "valid_to"))
