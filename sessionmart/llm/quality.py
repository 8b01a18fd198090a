"""Document quality from histogram gradient-boosted trees over text statistics.

Workers turn each whole text into a row of statistics.  Trees are grown on a
bounded sample of labelled rows: features are cut into quantile bins, and a
split is found from per-bin sums of gradients.  All trees have one depth and
lie in flat arrays, so scoring walks every document down a tree level at a
time in numpy, without branching per document.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sessionmart.llm.batches import map_texts
from sessionmart.llm.samples import labelled_sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ("log_chars", "log_words", "word_length", "longest_word", "upper", "digits", "marks", "stops", "spaces",
              "lines", "distinct_words", "repeated_next", "distinct_lines", "one_char_words", "accented")


def _classes() -> np.ndarray:
    table = np.full(128, 6, np.int8)
    for number, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>!=+_~^@\\/{}[]", b".,;:?'\"()-",
                                    b" \t\r\v\f", b"\n")):
        table[list(chars)] = number
    return table


def _sums(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(of, values, minlength=n)


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros."""
    n = len(texts)
    sizes = np.fromiter(map(len, texts), np.int64, n)
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)  # a line end closes each text
    text_of = np.repeat(np.arange(n), sizes + 1)
    kind = np.where(codes < 128, _classes()[np.minimum(codes, 127)], 7)
    counts = np.bincount(text_of * 8 + kind, minlength=8 * n).reshape(n, 8).astype(float)
    counts[:, 5] -= 1
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    word = ~blank
    first = np.flatnonzero(word & np.concatenate(([True], blank[:-1])))
    chars = np.maximum(sizes, 1)
    out = np.zeros((n, len(STATISTICS)), np.float32)
    out[:, 0] = np.log1p(sizes)
    out[:, 4:10] = (counts[:, [0, 1, 2, 3, 4, 5]] / chars[:, None])
    out[:, 14] = counts[:, 7] / chars
    # Lines and words are compared by 64-bit hashes of their characters and places.
    place = np.arange(len(codes), dtype=np.uint64)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)

    def hashes(starts):
        origin = np.repeat(place[starts], np.diff(np.append(starts, len(codes))))
        spot = (place[starts[0]:] - origin) * np.uint64(2) + np.uint64(1)
        return np.add.reduceat(np.where(codes[starts[0]:] == 10, np.uint64(0), mixed[starts[0]:] * spot),
                               starts - starts[0])

    def distinct(hashed, owner):
        _, where = np.unique(hashed + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), return_index=True)
        return np.bincount(owner[where], minlength=n)

    ends = np.flatnonzero(codes == 10)
    lines = np.concatenate(([0], ends[:-1] + 1))
    line_of = text_of[lines]
    out[:, 12] = distinct(hashes(lines), line_of) / np.bincount(line_of, minlength=n)
    out[sizes == 0, 12] = 0
    if len(first):
        owner = text_of[first]
        length = np.add.reduceat(word.astype(np.int64), first)
        mixed[blank] = 0
        hashed = hashes(first)
        words = np.maximum(np.bincount(owner, minlength=n), 1)
        out[:, 1] = np.log1p(np.bincount(owner, minlength=n))
        out[:, 2] = _sums(length, owner, n) / words
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        out[owner[starts], 3] = np.maximum.reduceat(length, starts)
        out[:, 10] = distinct(hashed, owner) / words
        again = np.concatenate(([False], (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])))
        out[:, 11] = _sums(again, owner, n) / words
        out[:, 13] = _sums(length == 1, owner, n) / words
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``, the last level being leaves.

    ``feature`` and ``threshold`` have a row per tree and a column per inner
    node, ``leaf`` a column per leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of ``x``."""
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 100, depth: int = 4, rate: float = 0.15, bins: int = 64,
               least: float = 3.0) -> BoostedTrees:
    """Boost ``trees`` trees on labels 0 and 1; ``least`` is added to each sum of second derivatives.

    Without both labels, every row scores their smoothed share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if not len(y) or y.min() == y.max():
        return BoostedTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    width = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, j], np.arange(1, bins) / bins)) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)], axis=1)  # bin b: above b cuts
    score = np.full(len(y), base)
    features, thresholds, leaves = (np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                                    np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            start, n = 2 ** level - 1, 2 ** level
            cell = ((node - start)[:, None] * width + np.arange(width)) * bins + binned
            g, h = (np.bincount(cell.ravel(), np.repeat(v, width), minlength=n * width * bins)
                    .reshape(n, width, bins).cumsum(axis=2) for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + least) + (all_g - g) ** 2 / (all_h - h + least) - all_g ** 2 / (all_h + least)
            best = gain.reshape(n, -1).argmax(axis=1)
            for i in range(n):
                j, b = divmod(int(best[i]), bins)
                if gain[i, j, b] > 1e-6 and b < len(cuts[j]):
                    features[t, start + i], thresholds[t, start + i] = j, cuts[j][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[t, node]] > thresholds[t, node])
        node -= inner
        leaves[t] = rate * np.bincount(node, slope, minlength=inner + 1) / (
            np.bincount(node, curve, minlength=inner + 1) + least)
        score += leaves[t, node]
    return BoostedTrees(features, thresholds, leaves, base)


def with_statistics(documents: DataFrame, text: str = "text", name: str = "statistics",
                    keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the array ``name`` of each whole text's ``STATISTICS``."""
    return map_texts(documents, text, lambda texts: [list(text_statistics(texts))],
                     [T.StructField(name, T.ArrayType(T.FloatType()))], keep)


def fit_quality(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", name: str = "statistics",
                label: str = "quality", sample: int = 20_000) -> BoostedTrees:
    """Grow trees on at most ``sample`` labelled rows of statistics, chosen by a hash of the key.

    Rows with a null key or label are left out.
    """
    rows = labelled_sample(statistics, labels, key, label, sample, [name])
    x = np.array([r[0] for r in rows], np.float32).reshape(len(rows), len(STATISTICS))
    return grow_trees(x, np.array([r[1] for r in rows], float))


def score_quality(statistics: DataFrame, model: BoostedTrees, name: str = "statistics", score: str = "quality_score",
                  ) -> DataFrame:
    """Replace the statistics by the probability ``score`` (0 to 1) of label 1."""
    keep = [c for c in statistics.columns if c not in (name, score)]
    schema = T.StructType([*[statistics.schema[c] for c in keep], T.StructField(score, T.DoubleType())])

    def run(frames):
        for frame in frames:
            x = np.stack(frame[name].to_numpy()) if len(frame) else np.zeros((0, len(STATISTICS)), np.float32)
            yield frame[keep].assign(**{score: model.scores(x)})

    return statistics.select(*keep, name).mapInPandas(run, schema)
