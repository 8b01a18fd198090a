"""Removing passages that repeat across a corpus.

Every run of several consecutive sentences is hashed, in all documents, and so
is each long sentence alone and each text that is shorter than a run.  Of
equal ones the first stays, by document key and place, and each sentence that
a later one covers is removed.  A passage that stands in many documents, in
whatever surroundings, thus survives once.

Only hashes are compared across documents.  Equal runs are reduced to their
first place before they are shuffled, and the texts move once, to meet the
places to cut.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sessionmart.llm.batches import slices
from sessionmart.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sentence ends after its closing marks and the white space that follows, or at a line end.
SENTENCE = re.compile(r"[^.!?…。\n]*(?:[.!?…。]+[\"'”»)]*(?:\s+|$)|\n\s*|[.!?…。]+|$)")


def sentences(text: str) -> list[str]:
    """The sentences of a text with the white space after them; joined, they are the text."""
    out, held = [], ""
    for piece in SENTENCE.findall(text):
        held += piece
        if piece[-1:].isspace():
            out.append(held)
            held = ""
    return [*out, held] if held else out


def run_hashes(text: str, length: int, least: int, long: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place, number of sentences and hash of each passage of a text.

    Passages are the runs of ``length`` sentences, or the whole text if it has
    fewer, with at least ``least`` characters, and the sentences of at least
    ``long`` words.
    """
    found = [s.strip() for s in sentences(text)]
    size = min(length, len(found))
    runs = map("\n".join, zip(*(found[i:] for i in range(size))))
    kept = [(i, size, run) for i, run in enumerate(runs) if len(run) >= least]
    # ``long`` words have a space between each two; where a run is one sentence, it is there already
    kept += [(i, 1, s) for i, s in enumerate(found)
             if len(s) >= 2 * long - 1 and (size > 1 or len(s) < least) and len(s.split()) >= long]
    return (np.array([i for i, _, _ in kept], np.int32), np.array([n for _, n, _ in kept], np.int32),
            np.array([xxhash.xxh3_64_intdigest(run) for _, _, run in kept], np.uint64).view(np.int64))


def without_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 2,
                              least: int = 40, long: int = 50) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the number of ``removed_sentences``.

    A passage is a run of ``length`` sentences that has at least ``least``
    characters, so that a few one-word sentences in a row do not count, a
    whole text of fewer sentences and as many characters, or a single sentence
    of at least ``long`` words.
    A text that consists of repeats only becomes empty; a null text stays
    null.  Rows with equal keys and texts count as one document, those with
    equal keys only as several, and rows with a null key stay as they are.
    """
    kind = documents.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("body", T.LongType()),
                           T.StructField("place", T.IntegerType()), T.StructField("size", T.IntegerType()),
                           T.StructField("run", T.LongType())])
    body = F.xxhash64(documents[text])

    def hashed(batches):
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                texts = batch.column(2).slice(start, stop - start).to_pylist()
                places, sizes, runs = zip(*(run_hashes(t, length, least, long) for t in texts))
                rows = np.repeat(np.arange(start, stop), [len(p) for p in places])
                yield pa.RecordBatch.from_arrays([*[batch.column(i).take(pa.array(rows)) for i in (0, 1)],
                                                  *[pa.array(np.concatenate(x)) for x in (places, sizes, runs)]], schema=arrow)

    runs = stored(documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(key, body, text)
                  .mapInArrow(hashed, schema), "sentence_runs")
    spot = F.struct("key", "body", "place")
    repeated = stored(runs.groupBy("run").agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
                      .where("first != last").select(F.col("run").alias("r"), "first"), "repeated_runs")
    later = runs.join(repeated, F.col("run") == F.col("r")).where(spot != F.col("first"))
    cuts = (later.groupBy(F.col("key").alias("__key"), F.col("body").alias("__body"))
            .agg(F.collect_set(F.struct("place", "size")).alias("__places")))
    rows = documents.join(cuts, (documents[key] == cuts["__key"]) & (body == cuts["__body"]), "left")
    columns = [c for c in documents.columns if c != "removed_sentences"]
    out = T.StructType([*[documents.schema[c] for c in columns], T.StructField("removed_sentences", T.IntegerType())])

    def cut(batches):
        arrow, at = to_arrow_schema(out), columns.index(text)
        for batch in batches:
            texts = batch.column(at)
            for start, stop in slices(texts):
                part = batch.slice(start, stop - start)
                new, removed = [], []
                for value, places in zip(part.column(at).to_pylist(), part.column(len(columns)).to_pylist()):
                    if places:
                        found = sentences(value)
                        gone = {p["place"] + i for p in places for i in range(p["size"])}
                        value = "".join(s for i, s in enumerate(found) if i not in gone)
                        removed.append(len(gone))
                    else:
                        removed.append(0)
                    new.append(value)
                made = [part.column(i) for i in range(len(columns))]
                made[at] = pa.array(new, arrow.field(at).type)
                yield pa.RecordBatch.from_arrays([*made, pa.array(removed, pa.int32())], schema=arrow)

    return rows.select(*columns, "__places").mapInArrow(cut, out)
