"""Per-group first and last values, computed as aggregates.

A window ``first_value``/``last_value`` over ``PARTITION BY g ORDER BY k``
sends each whole group to one task, and a frame that runs from the current
row to the group's end is re-evaluated for every row.  Both break down when
one group (a very busy user, say) holds a large share of the rows.

Here the first value is ``min_by(value, key)`` and the last is
``max_by(value, key)``: aggregates that Spark reduces inside every map task
before the shuffle.  Where every row needs its group's value, the per-group
result is joined back on the group key; adaptive execution splits a skewed
group's partition on the large side of that join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(*parts: Column) -> Column:
    """A struct whose ordering is the row order (fields compared left to right)."""
    return F.struct(*parts)


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Key fields sorting ``c`` ascending with nulls after every value."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def group_values(df: DataFrame, group_by: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """One row per group (null keys form one group) with the given aggregates."""
    return df.groupBy(*group_by).agg(*[agg.alias(name) for name, agg in values.items()])


def join_group_values(df: DataFrame, per_group: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Every row of ``df`` with the columns of its group's row in ``per_group``.

    Group keys match null-safely, so rows with a null key get the values of
    the null group.  The null-safe keys put a fresh shuffle under both join
    sides, which lets adaptive execution split a hot group's partition.
    """
    renamed = {c: f"__group_{c}" for c in group_by}
    values = [c for c in per_group.columns if c not in renamed]
    for c, alias in renamed.items():
        per_group = per_group.withColumnRenamed(c, alias)
    cond = [F.col(c).eqNullSafe(F.col(alias)) for c, alias in renamed.items()]
    return (df.join(per_group, cond, "left")
            .drop(*renamed.values())
            .select(*df.columns, *values))


def attach_group_values(df: DataFrame, group_by: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """Every row of ``df`` with its group's aggregates appended."""
    return join_group_values(df, group_values(df, group_by, values), group_by)
