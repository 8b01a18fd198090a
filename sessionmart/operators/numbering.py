"""Row numbers in a total order, within groups, without hot tasks.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each whole group to a
single task, and without ``PARTITION BY`` the whole table.  When one group
holds a large share of the rows, that task decides the job's run time.

``number_rows`` instead sorts the rows by ``(g, k)`` with range partitioning,
which splits even a single huge group over many partitions, and writes the
sorted partitions to the session's checkpoint folder.  A first pass reports,
per partition, its first and last group and how many rows the last group has
there (a handful of values per partition).  From these the driver works out,
for each partition, how many rows of its first group lie in earlier
partitions; that table has one entry per partition, so its size is bounded
by the partition count, not by the data.  A second pass numbers the rows of
each partition in order and adds that offset.  Both passes are Arrow batch
scans; neither shuffles.

The result keeps the sorted order: partition by partition, row by row, so
collecting it returns rows in numbering order.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.sinks.workspace import shared_folder

# The batch functions below run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP = "__number_group"
_PART = "__number_part"

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("first_key", T.StringType()),
    T.StructField("last_key", T.StringType()),
    T.StructField("last_rows", T.LongType()),
])


def _changes(keys: pa.Array) -> np.ndarray:
    """For each row after the first, whether its group key differs from the row before (in Arrow)."""
    n = len(keys)
    if n < 2:
        return np.zeros(0, dtype=bool)
    return pc.not_equal(keys.slice(1), keys.slice(0, n - 1)).to_numpy(zero_copy_only=False)


def _summarize(batches):
    part, rows, first, last, last_rows = None, 0, None, None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        keys = batch.column(_GROUP)
        if part is None:
            part = batch.column(_PART)[0].as_py()
            first = keys[0].as_py()
        tail = keys[n - 1].as_py()
        differs = np.nonzero(pc.not_equal(keys, pa.scalar(tail, pa.string())).to_numpy(zero_copy_only=False))[0]
        run = n if len(differs) == 0 else n - 1 - int(differs[-1])
        last_rows = last_rows + run if (len(differs) == 0 and tail == last) else run
        last = tail
        rows += n
    if part is not None:
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "rows": [rows], "first_key": [first],
             "last_key": [last], "last_rows": [last_rows]},
            schema=pa.schema([("part", pa.int32()), ("rows", pa.int64()),
                              ("first_key", pa.string()), ("last_key", pa.string()),
                              ("last_rows", pa.int64())]))


def partition_offsets(summary) -> dict[int, int]:
    """Per partition, the rows of its first group held by earlier partitions (non-zero only)."""
    offsets: dict[int, int] = {}
    carry_key, carry_rows = None, 0
    for row in sorted(summary, key=lambda r: r["part"]):
        if not row["rows"]:
            continue
        offset = carry_rows if row["first_key"] == carry_key else 0
        if offset:
            offsets[row["part"]] = offset
        if row["first_key"] == row["last_key"]:
            carry_rows = offset + row["rows"]
        else:
            carry_rows = row["last_rows"]
        carry_key = row["last_key"]
    return offsets


def _numberer(offsets, names: list[str], seq_name: str):
    def number(batches):
        carry_key, carry_rows, started = None, 0, False
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column(_GROUP)
            head = keys[0].as_py()
            if not started:
                carry_key = head
                carry_rows = offsets.value.get(batch.column(_PART)[0].as_py(), 0)
                started = True
            idx = np.arange(n)
            is_new = np.empty(n, dtype=bool)
            is_new[0] = head != carry_key
            is_new[1:] = _changes(keys)
            start = np.maximum.accumulate(np.where(is_new, idx, 0))
            seq = idx - start + 1
            if not is_new[0]:
                seq[start == 0] += carry_rows
            carry_key, carry_rows = keys[n - 1].as_py(), int(seq[-1])
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(seq, type=pa.int64())], names=names + [seq_name])
    return number


def number_rows(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                name: str = "seq", num_partitions: int | None = None) -> DataFrame:
    """``df`` with the long ``name`` = 1, 2, 3, ... within each ``partition_by`` group in ``order``.

    ``order`` should make the order total; rows that tie on every order
    column get consecutive numbers in an unspecified order.  Null group keys
    form one group.  Without ``partition_by`` the whole frame is numbered,
    which gives each row its position in a global sort.  ``num_partitions``
    sets the range partitions (default: ``spark.sql.shuffle.partitions``);
    size it so one partition fits a task.
    """
    spark = df.sparkSession
    shared_folder(spark)  # checkpoint() writes there
    partition_by = list(partition_by)
    group = (F.to_json(F.struct(*[F.col(c) for c in partition_by]))
             if partition_by else F.lit(""))
    sort_cols = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    staged = (df.repartitionByRange(*([num_partitions] if num_partitions else []), *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .checkpoint(eager=True)
              .withColumn(_GROUP, group)
              .withColumn(_PART, F.spark_partition_id()))
    summary = staged.select(_PART, _GROUP).mapInArrow(_summarize, _SUMMARY_SCHEMA).collect()
    # Offsets exist only where a group continues from an earlier partition:
    # at most one per partition, shipped once per executor.
    offsets = spark.sparkContext.broadcast(partition_offsets([r.asDict() for r in summary]))
    names = list(df.columns)
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(name, T.LongType(), True)])
    return staged.mapInArrow(_numberer(offsets, names, name), out_schema)
