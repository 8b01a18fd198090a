"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams.  Their embeddings are averaged
and passed to a linear softmax with the classes "clean" and "toxic", so an
unseen misspelling scores like the words it shares n-grams with.  A document
is as toxic as its most toxic word: one insult in a long text counts in full.

Labels exist per document, not per word.  Training therefore alternates
between finding each document's most toxic word under the current model and
a gradient step on that word's n-gram embeddings and the softmax layer
together.  Words of clean documents are pushed down, so in a toxic document
only what clean ones lack stays on top.

Because softmax and average are linear up to the last step, a trained model
folds into one number per n-gram bucket, and scoring is a table lookup.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.llm.batches import map_texts
from sessionmart.llm.samples import labelled_sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NGRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18


def word_ngrams(texts: list[str]):
    """N-grams of the words of lower-cased ``texts``, letters and digits only.

    Returns the bucket ids, one row per n-gram length and character position
    (``-1`` where no n-gram starts), the position of each word's first
    character and the text each word is in.
    """
    texts = [t.lower() for t in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    plain = np.zeros(128, bool)
    plain[[*range(48, 58), *range(97, 123)]] = True
    letter = np.where(codes < 128, plain[np.minimum(codes, 127)],
                      (codes >= 0xC0) & ~((codes >= 0x2000) & (codes < 0x2070)) & (codes != 0x3000))
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # of each run of other characters, one stays as the boundary
    ends = np.cumsum(sizes)
    text_of = np.searchsorted(ends, np.flatnonzero(kept), side="right")
    chars = np.concatenate(([0], np.where(letter, codes, 0)[kept], [0])).astype(np.uint32)
    inside = chars != 0
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    n = len(chars)
    ids = np.full((len(NGRAMS), n), -1, np.int32)
    mixed, valid = chars.copy(), inside[1:].copy()
    for length in range(2, max(NGRAMS) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) + chars[length - 1:] + np.uint32(length)
        if length >= 3:
            valid = valid[:len(mixed)] & inside[length - 2:n - 1][:len(mixed)]
            if length in NGRAMS:
                bucket = ((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
                # kept at the n-gram's second character, which is always inside the word
                ids[NGRAMS.index(length), 1:len(mixed) + 1] = np.where(valid, bucket, -1)
    return ids, first, text_of[first - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: per n-gram bucket, the toxic minus the clean logit; a zero follows for absent n-grams."""

    weights: np.ndarray
    bias: float
    scale: float
    shift: float

    def word_logits(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = self.weights[ids].sum(axis=0)
        count = (ids >= 0).sum(axis=0)
        return np.add.reduceat(total, first) / np.add.reduceat(count, first) + self.bias

    def top_logits(self, texts: list[str]) -> np.ndarray:
        """The most toxic word's logit per text; for a text without words, that of an unknown word."""
        top = np.full(len(texts), self.bias)
        ids, first, text_of = word_ngrams(texts)
        if len(first):
            logits = self.word_logits(ids, first)
            starts = np.flatnonzero(np.diff(text_of, prepend=-1))
            top[text_of[starts]] = np.maximum.reduceat(logits, starts)
        return top

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.top_logits(texts) + self.shift, -50, 50)))


class _Examples:
    """Distinct words of the training texts as bags of n-gram buckets, and which text has which words."""

    def __init__(self, texts: list[str], chunk: int = 200):
        keys, order = np.zeros(0, np.uint64), np.zeros(0, np.uint64)  # of the words found: sorted, and as stored
        bags, sizes, pairs = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.uint64)]
        for at in range(0, len(texts), chunk):
            ids, first, text_of = word_ngrams(texts[at:at + chunk])
            if not len(first):
                continue
            mixed = (ids.astype(np.uint64) + np.uint64(2)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = np.where(ids >= 0, mixed ^ (mixed >> np.uint64(29)), np.uint64(0)).sum(axis=0, dtype=np.uint64)
            word = np.add.reduceat(mixed, first)
            found, where = np.unique(word, return_index=True)
            new = ~np.isin(found, keys)
            ends = np.append(first[1:], ids.shape[1])
            taken = np.zeros(ids.shape[1] + 1, np.int8)
            taken[first[where[new]]] += 1
            taken[ends[where[new]]] -= 1
            own = np.cumsum(taken[:-1]).astype(bool)
            columns = ids[:, own].T
            counts = np.add.reduceat((columns >= 0).sum(axis=1), np.flatnonzero(np.isin(np.flatnonzero(own), first))) \
                if new.any() else np.zeros(0, np.int64)
            bags.append(columns[columns >= 0])
            sizes.append(counts)
            pairs.append(np.unique(np.stack([text_of.astype(np.uint64) + np.uint64(at), word]), axis=1))
            order = np.append(order, found[new][np.argsort(where[new])])  # the bags follow the text
            keys = np.union1d(keys, found[new])
        pairs = np.concatenate(pairs, axis=1)
        rank = np.argsort(order)
        self.word = rank[np.searchsorted(order[rank], pairs[1])]
        self.text = pairs[0].astype(np.int64)
        self.bag, self.size = np.concatenate(bags), np.concatenate(sizes)
        self.start = np.cumsum(self.size) - self.size


def train(texts: list[str], toxic: np.ndarray, dimensions: int = 8, steps: int = 80, rate: float = 0.3,
          damping: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax layer to texts labelled 0 or 1; the same input gives the same model.

    ``damping`` shortens the steps of n-grams seen in few texts, which would otherwise be learned by heart.
    """
    toxic = np.asarray(toxic, float)
    data = _Examples(texts)
    known = toxic[np.unique(data.text)]  # of texts that have words
    if not len(known) or known.min() == known.max():  # nothing to tell apart: every text gets the share of toxic ones
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros((1 << BUCKET_BITS) + 1, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, ((1 << BUCKET_BITS) + 1, dimensions)).astype(np.float32)
    embeddings[-1] = 0
    layer, bias = random.normal(0, 0.5, (dimensions, 2)).astype(np.float32), np.zeros(2)
    seen_e, seen_l, seen_b = np.full(len(embeddings), damping), damping, damping
    starts = np.flatnonzero(np.diff(data.text, prepend=-1))
    labels = toxic[data.text[starts]]
    share = labels.mean()
    weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    text_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data.word))))
    for step in range(steps):
        toward = layer[:, 1] - layer[:, 0]
        logits = np.add.reduceat((embeddings @ toward)[data.bag], data.start) / data.size + bias[1] - bias[0]
        of_pair = logits[data.word]
        top = np.maximum.reduceat(of_pair, starts)
        # Each text's error is shared by its words in proportion to exp(sharpness * logit): by many at first, so
        # that words common to toxic texts emerge, and at last by the most toxic one.
        sharpness = 0.5 + 4 * step / steps
        near = np.exp(sharpness * (of_pair - top[text_of]))
        near /= np.add.reduceat(near, starts)[text_of]
        error = (1 / (1 + np.exp(-top)) - labels) * weight
        pull = np.bincount(data.word, near * error[text_of], minlength=len(data.size))
        word = np.flatnonzero(np.abs(pull) > 1e-4)
        pull, size = pull[word], data.size[word]
        grams = data.bag[np.repeat(data.start[word] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        change = np.bincount(grams, np.repeat(pull / size, size), minlength=len(embeddings))
        mean = change @ embeddings
        seen_e += change ** 2
        seen_l += (mean ** 2).mean()
        seen_b += pull.sum() ** 2
        embeddings -= (rate * change / np.sqrt(seen_e))[:, None].astype(np.float32) * toward
        layer += (rate * 0.1 * mean / np.sqrt(seen_l))[:, None] * np.array([1, -1])
        bias += rate * 0.1 * pull.sum() / np.sqrt(seen_b) * np.array([1, -1])
    # Both classes weighed the same so far; the odds of a toxic text correct for that.
    return ToxicityModel((embeddings @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]),
                         1.0, float(np.log(share / (1 - share))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = 4000, longest: int = 20_000) -> ToxicityModel:
    """Train on a sample of at most ``sample`` labelled documents of up to ``longest`` characters.

    The sample is fixed by a hash of the key, so reruns give the same model.
    Rows with a null key, text or label teach nothing and are left out.
    Documents none of which can be learned from are an error, as a model of
    nothing would score them all alike.
    """
    rows = labelled_sample(documents.where(F.length(text) <= longest), labels, key, label, sample, [text])
    if not rows and not documents.isEmpty():
        raise ValueError(f"no document has a {label!r} label and a text of up to {longest} characters to learn from")
    return train([r[0] for r in rows], np.array([r[1] for r in rows], float))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the probability ``name`` (0 to 1) that each whole text is toxic.

    Null and empty texts score like a text of unknown words.  ``keep`` limits
    the columns carried along.
    """
    return map_texts(documents, text, lambda texts: [model.scores(texts)], [T.StructField(name, T.DoubleType())], keep)
