"""Connected components of a graph of links, and their local counterpart in numpy."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.storage import stored
from sessionmart.operators.groups import join_group_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links ``a[i]``-``b[i]`` connect.

    ``labels[i]`` is the smallest member of the group of ``i``, before and
    after.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        high, low = np.maximum(x, y)[apart], np.minimum(x, y)[apart]
        np.minimum.at(labels, high, low)
        while (labels != (further := labels[labels])).any():
            labels = further


def connected_components(links: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """Each node that has a link to another one, as ``node``, with the smallest node it can reach, ``component``.

    Every round points the links of a node at the smallest of its
    neighbours, first for its larger neighbours and then for its smaller
    ones, until each component is a star around its smallest node.  Links
    with a null end are ignored.  A node's neighbours are reduced to a
    minimum before they are shuffled and are never gathered in one place: the
    minimum is joined back in a way that lets Spark split a node with very many.
    """
    edges = links.select(F.greatest(source, target).alias("u"), F.least(source, target).alias("v")) \
        .where(F.col(source).isNotNull() & F.col(target).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # larger neighbours go to the smallest one
        edges = (join_group_values(both.where("v > u"), least, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        edges = stored(edges, "links")
        # smaller neighbours and the node itself go to the smallest one
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (join_group_values(edges, least, ["u"]).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        edges = stored(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
