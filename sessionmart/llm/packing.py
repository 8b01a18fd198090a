"""Packing tokenised documents into training sequences of equal cost.

A piece of ``n`` tokens costs ``n`` plus a quadratic term for attention within
it.  Pieces are dealt out in descending order, each to the sequence of lowest
cost that still has room, so that sequences take about the same time to train
on.  What finds no room is cut to fill the space left.

Documents are packed where they are read, in windows of about a million
tokens: nothing is shuffled, and at most one sequence a window is not full.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sessionmart.llm.batches import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of a byte-level BPE tokenizer file, ``name.json``, whose ranks lie beside it in ``name.tiktoken``.

    The ranks give the same ids several times faster.  Texts they are unfit
    for go through the tokenizer file itself: those that name one of its
    special tokens, and those with a run of thousands of characters without a
    place to split, where merging by ranks takes quadratic time.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            special = [re.escape(x["content"]) for x in json.load(file)["added_tokens"]]
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.unfit = re.compile("|".join([*special, r"\S{4000}", r"\s{4000}"]))

    def ids(self, text: str) -> np.ndarray:
        if self.unfit.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        return np.asarray(self.fast.encode_to_numpy(text, disallowed_special=()), "<u4")


def pack(lengths: np.ndarray, room: int, attention: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of the given ``lengths``.

    ``attention`` is the cost of a token pair relative to that of a token.
    """
    whole = lengths // room
    number = 0
    for i in np.flatnonzero(whole):
        for k in range(whole[i]):
            yield int(i), k * room, room, number, 0
            number += 1
    rest = lengths - whole * room
    bins = -(-int(rest.sum()) // room)
    free, cost = np.full(bins, room), np.zeros(bins)
    late = []

    def put(i, start, length, b):
        offset = room - int(free[b])
        free[b] -= length
        cost[b] += length + attention * length ** 2
        return int(i), int(start), int(length), number + int(b), offset

    for i in np.argsort(-rest, kind="stable"):
        length = int(rest[i])
        if not length:
            break
        b = int(np.argmin(np.where(free >= length, cost, np.inf)))
        if free[b] >= length:
            yield put(i, whole[i] * room, length, b)
        else:
            late.append(i)
    for i in late:
        start, length = int(whole[i] * room), int(rest[i])
        while length:
            b = int(np.argmax(free))
            cut = min(length, int(free[b]))
            yield put(i, start, cut, b)
            start, length = start + cut, length - cut


def pack_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", room: int = 2048,
                   end: int = 1, attention: float = 1 / 2048, window: int = 1_000_000) -> DataFrame:
    """One row per piece of a document, in sequences of up to ``room`` tokens.

    A document is the ids of its text (null: empty) followed by the id
    ``end``.  A row has ``key``, the piece's ``start`` in its document,
    ``length`` and ``tokens`` (little-endian unsigned 32-bit ids), the
    document's ``doc_tokens``, and ``sequence_id`` and ``offset``.  Repeated
    rows are packed as often as they occur.
    """
    schema = T.StructType([
        T.StructField(key, documents.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("tokens", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def run(batches):
        encoder, arrow = Encoder(tokenizer), to_arrow_schema(schema)
        following = TaskContext.get().partitionId() << 40
        keys, held, tokens = [], [], 0

        def packed():
            nonlocal following, keys, held, tokens
            if held:
                lengths = np.array([len(x) for x in held])
                pieces = list(pack(lengths, room, attention))
                at, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays(keys).take(pa.array(at)), pa.array(start), pa.array(length),
                     pa.array([held[i][s:s + n].tobytes() for i, s, n in zip(at, start, length)], pa.binary()),
                     pa.array(lengths[at]), pa.array(sequence + following), pa.array(offset)], schema=arrow)
                following += int(sequence.max()) + 1
            keys, held, tokens = [], [], 0

        for batch in batches:
            for begin, stop in slices(batch.column(1)):
                keys.append(batch.column(0).slice(begin, stop - begin))
                for t in batch.column(1).slice(begin, stop - begin).fill_null("").to_pylist():
                    held.append(np.append(encoder.ids(t), np.uint32(end)))
                    tokens += len(held[-1])
                if tokens >= window:
                    yield from packed()
        yield from packed()

    return documents.select(key, text).mapInArrow(run, schema)
