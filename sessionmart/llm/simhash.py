"""Near-duplicate documents by SimHash fingerprints.

Each word shingle of a text votes with its 64-bit hash; a fingerprint bit is
set if more than half of the hashes have it.  Texts whose fingerprints differ
in few bits are linked.

Fingerprints are compared exactly, tile by tile, with exclusive-or and bit
counts.  Comparing every tile with every other would grow with the square of
the corpus, so a tile holds only fingerprints that agree in two of
``distance + 2`` blocks of bits (six at least): differences within the
distance leave at least two blocks as they are, so no link is lost.  A pair of
block values shared by very many fingerprints is spread over several tiles,
each pair of which is one unit of work.  Within a tile, rows are ordered by their number of set bits, and parts
whose numbers differ by more than the distance are skipped.

A tile reports which of its fingerprints hang together, one row each, never
all linked pairs.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.llm.batches import map_texts, sorted_groups
from sessionmart.llm.graph import connected_components, join_labels
from sessionmart.llm.storage import stored
from sessionmart.llm.tiles import tile_pairs
from sessionmart.operators.groups import join_group_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
PART = 1024


def fingerprint(text: str, shingle: int = 4) -> int:
    """The fingerprint of one text; zero if it has no words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    hashed = [xxhash.xxh64_intdigest(s, SEED)
              for s in map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 100_000):
        bits = np.unpackbits(np.array(hashed[at:at + 100_000], ">u8").view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashed)).view(">u8")[0])


def with_fingerprints(documents: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 4,
                      keep: list[str] | None = None) -> DataFrame:
    """``documents`` with each whole text's fingerprint as a (signed) long; null texts count as empty."""
    def compute(texts):
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]
    return map_texts(documents, text, compute, [T.StructField(name, T.LongType())], keep)


def linked_groups(prints: np.ndarray, side: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one that it hangs together with by links.

    Only rows of different sides are compared, unless there is one side.
    """
    one_side = side.min() == side.max()
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    labels = np.arange(len(prints))
    parts = [order[i:i + PART] for i in range(0, len(order), PART)]
    for i, left in enumerate(parts):
        for right in parts[i:]:
            if ones[right[0]] - ones[left[-1]] > distance:
                break
            near = np.bitwise_count(prints[left][:, None] ^ prints[right]) <= distance
            if not one_side:
                near &= side[left][:, None] != side[right]
            a, b = np.nonzero(near)
            labels = join_labels(labels, left[a], right[b])
    return labels


def similar_fingerprints(prints: DataFrame, name: str = "fingerprint", distance: int = 4,
                         tile_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints, enough to connect all those within ``distance`` bits step by step.

    ``prints`` should hold each fingerprint once.  A tile pair holds about
    twice ``tile_rows`` rows at most.
    """
    edges = np.linspace(0, 64, max(distance + 2, 6) + 1).astype(int)
    blocks = [F.shiftrightunsigned("p", int(a)).bitwiseAND((1 << int(b - a)) - 1) for a, b in zip(edges, edges[1:])]
    width = int(np.diff(edges).max())
    # The number of the pair of blocks, then both values: 26 bits at most.
    agreeing = F.array(*[F.shiftleft(F.lit(n).cast("long"), 2 * width) + F.shiftleft(a, width) + b
                         for n, (a, b) in enumerate(combinations(blocks, 2))])
    rows = prints.select(F.col(name).alias("p")).where("p IS NOT NULL").select("p", F.explode(agreeing).alias("block"))
    rows = tile_pairs(rows, ["block"], "p", tile_rows)
    # One long per pair of tiles keeps the sort and the search for group ends cheap.
    pair = F.shiftleft("block", 36) + F.shiftleft("low", 18) + F.col("high")
    rows = rows.select("p", "side", pair.alias("tile")).repartition("tile").sortWithinPartitions("tile")

    def compare(batches):
        for _, group in sorted_groups(batches, "tile", least=2):
            found = group["p"].view(np.uint64)
            first = linked_groups(found, group["side"], distance)
            linked = np.flatnonzero(first != np.arange(len(first)))
            if len(linked):
                yield pa.RecordBatch.from_pydict({"a": group["p"][linked], "b": group["p"][first[linked]]})

    return rows.mapInArrow(compare, "a long, b long")


def _grouped(documents: DataFrame, key: str, text: str, shingle: int, distance: int) -> DataFrame:
    """One row per document: ``key``, ``body`` (a hash of its text), ``fingerprint``, ``group`` and ``component``."""
    rows = documents.select(key, text, F.xxhash64(text).alias("__body"))
    prints = stored(with_fingerprints(rows, text, "__print", shingle, [key, "__body"]), "fingerprints")
    prints = prints.select(F.col(key).alias("key"), F.col("__body").alias("body"), F.col("__print").alias("fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    components = connected_components(similar_fingerprints(distinct, distance=distance))
    owner = (distinct.join(components, distinct["fingerprint"] == components["node"], "left")
             .select(F.col("fingerprint").alias("p"), "first", F.coalesce("component", "fingerprint").alias("group")))
    smallest = owner.groupBy("group").agg(F.min("first").alias("component"))
    named = join_group_values(owner, smallest, ["group"]).select("p", "group", "component")
    return prints.join(named, prints["fingerprint"] == named["p"]).drop("p")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per document: ``key``, its ``fingerprint`` (long) and ``component``, the smallest key reachable by links.

    Documents without words share the fingerprint zero and are linked like
    others.  A repeated row stays repeated; a null key never names a
    component that has another key.
    """
    return _grouped(documents, key, text, shingle, distance).select(F.col("key").alias(key), "fingerprint", "component")


def one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                      distance: int = 4) -> DataFrame:
    """``documents`` with exactly one row for each group of near-duplicates: that of the smallest key.

    A row with a null key stays only if its group has no other.  Rows that
    share a key but not their text are separate documents.
    """
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "body")
    stay = (_grouped(documents, key, text, shingle, distance).groupBy("group").agg(F.min(order).alias("best"))
            .select(F.col("best.key").alias("__key"), F.col("best.body").alias("__body")))
    same = documents[key].eqNullSafe(F.col("__key")) & (F.xxhash64(documents[text]) == F.col("__body"))
    return documents.join(stay, same).dropDuplicates(["__key", "__body"]).drop("__key", "__body")
