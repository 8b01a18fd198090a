"""Computing columns from whole texts in Arrow batches.

A batch of rows can hold very long texts, so its texts are handed on in
slices of limited size.  Only a single text longer than that limit makes a
larger slice: texts are never cut.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 2_000_000


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose texts hold about ``limit`` bytes together."""
    sizes = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def map_texts(df: DataFrame, text: str, compute: Callable[[list[str]], Sequence], fields: list[T.StructField],
              keep: Sequence[str] | None = None) -> DataFrame:
    """``keep`` columns of ``df`` (default: all) plus ``fields`` computed from column ``text``.

    ``compute`` gets a list of texts, with null as the empty text, and
    returns one array per field.  A kept column with a new field's name is
    replaced by it.
    """
    new = {f.name for f in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c not in new]
    position = df.columns.index(text)
    source = df.select(*[df[c].alias(f"k{i}") for i, c in enumerate(keep)], df[df.columns[position]].alias("text"))
    schema = T.StructType([*[T.StructField(c, df.schema[c].dataType) for c in keep], *fields])

    def run(batches):
        arrow = to_arrow_schema(schema)
        for batch in batches:
            column = batch.column(len(keep))
            for start, stop in slices(column):
                texts = column.slice(start, stop - start).fill_null("").to_pylist()
                made = [pa.array(x, type=arrow.field(len(keep) + i).type) for i, x in enumerate(compute(texts))]
                kept = [batch.column(i).slice(start, stop - start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=arrow.names)

    return source.mapInArrow(run, schema)


def sorted_groups(batches, key: str, least: int = 1) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The groups of equal ``key`` in batches sorted by it, as one array per column; one group is held at a time.

    Groups of fewer than ``least`` rows are passed over.
    """
    held: list[pa.RecordBatch] = []
    last = None

    def whole():
        if sum(map(len, held)) >= least:
            table = pa.Table.from_batches(held)
            yield last, {c: table.column(c).to_numpy() for c in table.column_names}

    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        # The first and last group of a batch may reach into its neighbours.
        inner = np.diff(edges) >= least
        inner[[0, -1]] = True
        for start, stop in zip(edges[:-1][inner].tolist(), edges[1:][inner].tolist()):
            if held and keys[start] != last:
                yield from whole()
                held = []
            last = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield from whole()
