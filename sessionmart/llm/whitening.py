"""Whitening of embeddings from exact integer statistics.

Vectors are put on a grid of whole numbers.  Within each task their
dimensions, shifted to start at zero, are cut into bit planes: one bit of one
dimension for 64 rows makes a word.  The number of rows in which two planes
are both set is the bit count of the words' conjunction, and the sum of these
counts, weighted by powers of two, is exactly the sum of the products of two
dimensions.  Sums of whole numbers don't depend on their order, so any
partitioning gives the same covariance to the last bit.

The covariance is centred while still in whole numbers, and only its
eigenvectors are floating point.  Only tables of one number per pair of
dimensions reach Spark's driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 4096
LARGEST = 2.0 ** 53  # doubles beyond it skip whole numbers
SPREADLESS = 1e-12  # share of the variance below which a component is rounding noise


@dataclass(frozen=True)
class Whitening:
    """What turns grid vectors of one length into uncorrelated components of variance one."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        near = x - base
        if self.n * (int(np.abs(near).max(initial=0)) + 1) >= 2 ** 63:
            near = near.astype(object)
        return near * self.n - np.array([s % self.n for s in self.sums], near.dtype)

    def components(self, centred: np.ndarray) -> np.ndarray:
        """The whitened components of ``centred`` rows; 0 for one without variance."""
        spread = np.sqrt(self.variances, where=self.variances > 0, out=np.full(len(self.variances), np.inf))
        return (centred.astype(np.float64) / self.n) @ self.axes / spread


def cross_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` of rows of non-negative whole numbers, as exact Python integers, by counting bits."""
    width = [max(int(top).bit_length(), 1) for top in values.max(axis=0)]
    dimension = np.repeat(np.arange(values.shape[1]), width)
    bit = np.concatenate([np.arange(w) for w in width])
    planes = np.packbits(values.T[dimension] >> bit[:, None] & 1, axis=1)
    words = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)
    weight = np.array([1 << int(b) for b in bit], object)
    starts = np.cumsum([0, *width[:-1]])
    products = np.zeros((values.shape[1],) * 2, object)
    for plane, at, power in zip(words, dimension, weight):
        together = np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64)
        products[at] += np.add.reduceat(together * weight, starts) * power
    return products


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact sums of the rows of ``x`` and of the products of each two dimensions."""
    base = x.min(axis=0)
    shifted = x - base
    sums, base = shifted.sum(axis=0).astype(object), base.astype(object)
    mixed = np.outer(base, sums)
    return sums + len(x) * base, cross_products(shifted) + mixed + mixed.T + len(x) * np.outer(base, base)


def _blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions and vectors of a batch's rows, vectors of one length together."""
    lists = batch.column(column)
    sizes = lists.value_lengths().to_numpy()
    values, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        for i in range(0, len(rows), BLOCK):
            part = rows[i:i + BLOCK]
            yield part, values[(ends[part] - size)[:, None] + np.arange(size)]


def _totals(batches, measure, as_type):
    """Per vector length, the sums over all blocks of the table that ``measure`` makes of a block."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _blocks(batch, "x"):
            made = measure(x)
            totals[x.shape[1]] = totals[x.shape[1]] + made if x.shape[1] in totals else made
    for size, table in totals.items():
        row, col = np.indices(table.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(table.size, size), pa.int32()), pa.array(row.ravel(), pa.int32()),
             pa.array(col.ravel(), pa.int32()), as_type(table.ravel())], names=["size", "row", "col", "value"])


def _tables(found: DataFrame) -> dict[int, np.ndarray]:
    tables: dict[int, np.ndarray] = {}
    cells = found.groupBy("size", "row", "col").agg(F.sum("value").alias("value")).collect()
    for size in {c["size"] for c in cells}:
        own = [c for c in cells if c["size"] == size]
        table = np.zeros((max(c["row"] for c in own) + 1, max(c["col"] for c in own) + 1), object)
        for c in own:
            table[c["row"], c["col"]] = int(c["value"]) if isinstance(c["value"], Decimal) else c["value"]
        tables[size] = table
    return tables


def fit_whitening(grid: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each length of the vectors in column ``x``, each row counting once."""
    def measure(x: np.ndarray) -> np.ndarray:
        sums, products = scatter(x)
        return np.vstack([products, sums, np.full(len(sums), len(x), object)])

    decimals = lambda values: pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))
    found = grid.mapInArrow(lambda batches: _totals(batches, measure, decimals),
                            "size int, row int, col int, value decimal(38,0)")
    fitted = {}
    for size, table in _tables(found).items():
        products, sums, n = table[:-2], table[-2], table[-1, 0]
        covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        trace = np.trace(covariance)
        values = np.where(values > SPREADLESS * trace, values, 0)
        fitted[size] = Whitening(n, sums, vectors, values, values / trace if trace > 0 else values)
    return fitted


def identity_errors(grid: DataFrame, fitted: dict[int, Whitening]) -> dict[int, float]:
    """Per vector length, how far the covariance of the whitened rows of ``grid`` is from the identity at most."""
    def measure(x: np.ndarray) -> np.ndarray:
        whitened = fitted[x.shape[1]].components(fitted[x.shape[1]].centred(x))
        return whitened.T @ whitened

    found = grid.mapInArrow(lambda batches: _totals(batches, measure, pa.array), "size int, row int, col int, value double")
    return {size: float(np.abs(table.astype(np.float64) / fitted[size].n - np.eye(len(table))).max())
            for size, table in _tables(found).items()}


def whiten_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16,
                   scale: float = 64, offset: int = 1_000_000) -> DataFrame:
    """One row per vector and component: ``key``, ``component`` from 1, ``whitened`` and what tells how far to trust it.

    An entry ``c`` becomes the whole number ``floor(scale * c) + offset``.
    The whitening is fitted on each different grid vector once: ``n`` of them.
    ``deviation`` is the sum over all dimensions of ``(n * x - sum of x)²``,
    ``explained`` the component's share of the variance, ``identity_error``
    the largest entry of the whitened vectors' covariance minus the identity.

    A vector that is null, or holds an entry that is null, not finite or
    beyond 2^53 on the grid, is left out; an empty one has no components.
    Vectors of different lengths are whitened apart.  A component without
    variance is 0 throughout, and the error then is 1.  Repeated rows are
    returned repeatedly.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = vectors.where(F.col(vector).isNotNull() & usable).select(
        F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset).alias("x"))
    grid = stored(rows.select("x").distinct(), "grid_vectors")
    fitted = fit_whitening(grid, components)
    errors = identity_errors(grid, fitted)
    schema = T.StructType([
        T.StructField(key, vectors.schema[key].dataType), T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0)),
        T.StructField("whitened", T.DoubleType()), T.StructField("explained", T.DoubleType()),
        T.StructField("identity_error", T.DoubleType())])

    def whiten(batches):
        for batch in batches:
            for positions, x in _blocks(batch, "x"):
                model = fitted[x.shape[1]]
                centred = model.centred(x)
                made = model.components(centred)
                exact = centred if np.abs(centred).max() < 2 ** 31 / np.sqrt(x.shape[1]) else centred.astype(object)
                deviation = [Decimal(int(d)) for d in (exact * exact).sum(axis=1)]
                count = made.shape[1]
                each = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(positions[each])),
                     pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()), pa.array(np.full(len(each), model.n, np.int64)),
                     pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)), pa.array(made.ravel()),
                     pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), errors[x.shape[1]]))],
                    names=schema.names)

    return rows.mapInArrow(whiten, schema)
