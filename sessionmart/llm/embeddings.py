"""Near-duplicate vectors by binary codes with error bounds.

Every vector is turned by one random rotation and reduced to the signs of
its coordinates, a corner of the unit cube's surface, together with the
cosine between the vector and that corner: the correction factor.  For
another vector ``q``, the product of ``q`` with the corner, divided by the
factor, is an unbiased estimate of the cosine.  The factor also tells how low
the estimate can be for a pair that is truly similar: the angle from ``q`` to
the corner is at most the angle between the two vectors plus the angle to the
corner.  Pairs below that bound are settled by the estimate, and only the rest
are computed exactly, in double precision.  The bound is certain, so no link
is lost.

Equal vectors are compared once, and groups of vectors are compared tile by
tile, which reports per vector its number of links and one connection.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.graph import connected_components, join_labels
from sessionmart.llm.storage import stored
from sessionmart.llm.tiles import tile_pairs
from sessionmart.operators.groups import join_group_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART = 1024


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation (orthogonal matrix) of ``size`` dimensions, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits and correction factors of unit vectors."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def similar_pairs(units: np.ndarray, codes: np.ndarray, factors: np.ndarray, side: np.ndarray, least: float):
    """Arrays ``a``, ``b`` of positions with cosine of at least ``least``, part by part; each pair comes once.

    Only rows of different sides are compared, unless there is one side.
    """
    size = units.shape[1]
    turned = (units @ rotation(size)).astype(np.float32)
    corners = ((np.unpackbits(codes, axis=1, count=size) * 2.0 - 1) / np.sqrt(size)).astype(np.float32)
    factors = np.clip(factors, 1e-6, 1)
    bound = np.cos(np.minimum(np.arccos(factors) + np.arccos(least), np.pi)) / factors - 1e-4  # for 32-bit rounding
    one_side = side.min() == side.max()
    rows = np.arange(len(units))
    lefts, rights = (rows, rows) if one_side else (rows[side == 0], rows[side == 1])
    for i in range(0, len(lefts), PART):
        left = lefts[i:i + PART]
        for j in range(i if one_side else 0, len(rights), PART):
            right = rights[j:j + PART]
            estimate = turned[left] @ corners[right].T / factors[right].astype(np.float32)
            a, b = np.nonzero(estimate >= bound[right])
            a, b = left[a], right[b]
            if one_side:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), 50_000):
                x, y = a[at:at + 50_000], b[at:at + 50_000]
                near = np.einsum("ij,ij->i", units[x], units[y]) >= least
                yield x[near], y[near]


def _normalised(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                           least: float = 0.93, tile_rows: int = 8192) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` to other vectors and ``component``, the smallest key reachable by links.

    Two vectors are linked if they have the same ``group`` and length and a
    cosine of at least ``least``.  A vector with a null group, without a
    direction (null, empty or all zeros) or with a null or non-finite
    component has no links and is its own component.  Repeated rows count as
    separate vectors.
    """
    value = F.col(vector)
    usable = F.col(group).isNotNull() & value.isNotNull() & F.exists(value, lambda x: x != 0) & F.forall(
        value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    # Two independent 64-bit hashes stand for the vector wherever only equality matters.
    rows = vectors.select(F.col(key).alias("key"), F.col(group).alias("group"), F.size(value).alias("dimensions"),
                          F.xxhash64(group, vector).alias("h1"), F.xxhash64(F.lit(1), vector, group).alias("h2"),
                          F.coalesce(usable, F.lit(False)).alias("usable"), value.alias("vector"))
    classes = stored(rows.where("usable").groupBy("h1", "h2", "group", "dimensions")
                     .agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
                     "vector_classes")

    def add_codes(frames):
        for frame in frames:
            for _, part in frame.groupby("dimensions"):
                codes, factors = encode(_normalised(part["vector"]))
                yield part.assign(code=[c.tobytes() for c in codes], factor=factors)

    coded = classes.select("h1", "group", "dimensions", "copies", "vector").mapInPandas(
        add_codes, f"h1 long, group {dict(classes.dtypes)['group']}, dimensions int, copies long, "
                   f"vector {dict(classes.dtypes)['vector']}, code binary, factor double")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        units = _normalised(frame["vector"])
        codes = np.frombuffer(b"".join(frame["code"]), np.uint8).reshape(len(frame), -1)
        copies, links, labels = frame["copies"].to_numpy(), np.zeros(len(frame), np.int64), np.arange(len(frame))
        for a, b in similar_pairs(units, codes, frame["factor"].to_numpy(), frame["side"].to_numpy(), least):
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            labels = join_labels(labels, a, b)
        ids = frame["h1"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[labels], "links": links})[links > 0]

    found = stored(tile_pairs(coded, ["group", "dimensions"], "h1", tile_rows)
                   .groupBy("group", "dimensions", "low", "high").applyInPandas(compare, "a long, b long, links long"),
                   "vector_links")
    links = found.groupBy(F.col("a").alias("h1")).agg(F.sum("links").alias("links"))
    components = connected_components(found).select(F.col("node").alias("h1"), "component")
    owner = (classes.select("h1", "h2", "first", "copies").join(links, "h1", "left").join(components, "h1", "left")
             .withColumn("component", F.coalesce("component", "h1")))
    smallest = owner.groupBy("component").agg(F.min("first").alias("least"))
    named = join_group_values(owner, smallest, ["component"]).select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "least")
    members = rows.select("key", *[F.when(F.col("usable"), F.col(h)).alias(h) for h in ("h1", "h2")])
    return members.join(named, ["h1", "h2"], "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "key").alias("component"))
