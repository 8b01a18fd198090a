"""Mixing sources to target weights by Pareto order sampling.

A source that should give ``r`` times its words gives each document ``floor(r)``
times for certain, and some of them once more.  Which ones is drawn with unequal
probabilities, so that a few very long texts do not fill the repeats: up to 2,000
words or so all have the same, and beyond it falls with the root of the length.
The probabilities are scaled so that the words expected are those needed.

The draw is by order: with a random number ``u`` fixed by its key, a document's
rank is the odds of ``u`` divided by the odds of its probability, and documents
are taken in rank order until the source's words are reached.  So the size of
the sample is fixed, unlike with independent draws.

The place where a source's sample ends is found from sums per range of ranks
and then within one range, so a source may be of any size.  A last document
that fits the remaining gap best brings the words close to the target.  The
decision is a small table, one row per source, which any scan of the
documents can apply without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def source_targets(sizes: DataFrame, weights: list[float], total: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target``: shares of ``total`` times all sizes, by weight.

    Sources in code point order, null last, get the ``weights`` in turn.  No
    target exceeds ``most`` times its source's size; what is above goes to
    the other sources by weight.  Reads a row per source, not per document.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
                                   .cast("double")).withColumn("full", most * F.col("source_size"))
    # Sources reach their limit in this order as the share per weight rises.
    rising = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(0, Window.unboundedFollowing)
    share = ((total * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("full").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    # The first source that stays below its limit tells the share of all that do.
    first_open = F.min(F.when(F.col("share") * F.col("weight") <= F.col("full"), F.struct("place", "share")))
    return (weighed.withColumn("share", share).withColumn("place", F.row_number().over(rising))
            .withColumn("open", first_open.over(Window.partitionBy())["share"])
            .select("source", "source_size",
                    F.least("full", F.coalesce(F.col("open") * F.col("weight"), "full")).alias("target")))


def _length_class(size: Column) -> Column:
    """0 for texts of up to 2,046 words, then one more for each doubling."""
    return F.greatest(F.lit(0), F.floor(F.log2(size + 1)) - 10).cast("int")


def _relative(length_class: Column) -> Column:
    """The chance of an extra copy relative to that of a short text."""
    return F.pow(F.lit(2.0), -length_class / 2)


def chance(share: Column, size: Column) -> Column:
    """The probability that a document of this size gives an extra copy."""
    return F.least(F.lit(1.0), share * _relative(_length_class(size)))


def _rank(key: str, p: Column, seed: int) -> Column:
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(2 ** 53)
    return u / (1 - u) * (1 - p) / p


def _shares(sizes: DataFrame, needs: DataFrame) -> DataFrame:
    """Per source ``s`` that needs extra copies, the ``share``: what a short text's chance must be to give ``need`` words.

    Reads one row per source and length class.  Where the share is above one,
    short texts are certain and longer ones make up for the rest.
    """
    classes = (sizes.groupBy("source", _length_class(F.col("size")).alias("long")).agg(F.sum("size").alias("words"))
               .join(needs, F.col("source").eqNullSafe(F.col("s"))))
    by_length = Window.partitionBy("s").orderBy("long")
    certain = F.coalesce(F.sum("words").over(by_length.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.sum(F.col("words") * _relative(F.col("long"))).over(by_length.rowsBetween(0, Window.unboundedFollowing))
    # The first class that is not certain tells the share; with rounding there may be none, and all are taken.
    fits = F.col("share") * _relative(F.col("long")) <= 1
    return (classes.withColumn("share", (F.col("need") - certain) / drawn).groupBy("s", "need")
            .agg(F.coalesce(F.min_by(F.when(fits, F.col("share")), F.when(fits, F.col("long"))), F.lit(float("inf"))).alias("share")))


def sampling_plan(sizes: DataFrame, targets: DataFrame, key: str, seed: int = 5) -> DataFrame:
    """Per source, all that decides a document's copies: ``whole``, ``share``, ``cut`` (last rank taken) and ``extra`` (a key).

    ``sizes`` has ``key``, ``source`` and ``size``; ``targets`` a row per
    ``source`` with ``source_size`` and ``target``.  ``share`` is null where
    whole copies are enough.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn("part", rate - F.col("whole"))
            .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")))
    drawn = stored(_shares(sizes, plan.where("part > 0").select(F.col("source").alias("s"), "need")), "shares")
    ranked = (sizes.join(drawn, F.col("source").eqNullSafe(F.col("s")))
              .withColumn("rank", _rank(key, chance(F.col("share"), F.col("size")), seed))
              .withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
              .select("s", "need", F.col(key).alias("id"), "size", "rank", "range"))
    sums = ranked.groupBy("s", "need", "range").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("s").orderBy("range"))
    # the first range that goes beyond the need holds the place where the sample ends
    last = (sums.withColumn("upto", upto).where("upto > need").groupBy("s")
            .agg(F.min(F.struct("range", (F.col("upto") - F.col("words")).alias("before"))).alias("at"))
            .select(F.col("s").alias("s1"), "at.*").withColumnRenamed("range", "end_range"))
    within = ranked.join(last, F.col("s").eqNullSafe(F.col("s1")) & (F.col("range") == F.col("end_range")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy("rank"))
    fits = F.col("running") <= F.col("need")
    cut = (within.withColumn("running", running).groupBy("s", "need", "end_range", "before")
           .agg(F.max(F.when(fits, F.col("rank"))).alias("cut"), F.max(F.when(fits, F.col("running"))).alias("reached"))
           .select(F.col("s").alias("s2"), (F.col("need") - F.coalesce("reached", "before")).alias("gap"),
                   F.coalesce("cut", F.col("end_range") / (RANGES - F.col("end_range"))).alias("cut")))
    missing = F.abs(F.col("size") - F.col("gap"))
    extra = (ranked.join(cut, F.col("s").eqNullSafe(F.col("s2"))).where((F.col("rank") > F.col("cut")) & (missing < F.col("gap")))
             .groupBy("s").agg(F.min(F.struct(missing.alias("missing"), "rank", "id")).alias("best"))
             .select(F.col("s").alias("s3"), F.col("best.id").alias("extra")))
    return (plan.join(drawn.select(F.col("s").alias("s4"), "share"), F.col("source").eqNullSafe(F.col("s4")), "left")
            .join(cut, F.col("source").eqNullSafe(F.col("s2")), "left")
            .join(extra, F.col("source").eqNullSafe(F.col("s3")), "left")
            .select("source", "source_size", "target", "whole", "share", F.coalesce("cut", F.lit(float("inf"))).alias("cut"), "extra"))


def copies(key: str, size: Column, seed: int = 5) -> Column:
    """How often a document is taken, given its size and the columns of its source's plan."""
    drawn = (_rank(key, chance(F.col("share"), size), seed) <= F.col("cut")) | F.coalesce(F.col(key) == F.col("extra"), F.lit(False))
    return (F.col("whole") + F.when(F.col("share").isNotNull() & drawn, 1).otherwise(0)).cast("int")


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``key``, ``source`` and the ``size`` in words of each whole text (null: 0)."""
    return documents.select(F.col(key), F.col(source).alias("source"),
                            _size(text).alias("size"))


def mix_sources(sizes: DataFrame, key: str = "doc_id", weights: list[float] = (3, 1, 2), total: float = 1.5,
                most: float = 2.0, seed: int = 5) -> DataFrame:
    """``sizes`` with the ``source_size``, ``target`` and ``copies`` (0 and up) that each document is taken.

    Reruns give the same mix.  Rows with equal keys share their fate.
    """
    plan = sampling_plan(sizes, stored(source_targets(sizes, list(weights), total, most), "targets"), key, seed)
    plan = stored(plan, "mix").withColumnRenamed("source", "mixed")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("mixed")))
            .select(*sizes.columns, "source_size", "target", copies(key, F.col("size"), seed).alias("copies")))


def mixed_documents(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                    weights: list[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0, seed: int = 5) -> DataFrame:
    """``documents`` as the mix has them: each row as often as it is taken, its columns unchanged.

    Rows are dealt out in a random order that reruns repeat, so that sources
    are mixed everywhere and the copies of a document lie far apart.
    """
    sizes = stored(document_sizes(documents, key, source, text), "sizes")
    plan = stored(sampling_plan(sizes, stored(source_targets(sizes, list(weights), total, most), "targets"), key, seed), "mix")
    columns = [f"c{i}" for i in range(len(documents.columns))]
    place = {c: columns[i] for i, c in enumerate(documents.columns)}
    rows = documents.toDF(*columns).join(plan, F.col(place[source]).eqNullSafe(F.col("source")))
    taken = (rows.withColumn("size", _size(place[text])).withColumn("copies", copies(place[key], F.col("size"), seed)).where("copies > 0")
             .select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    return (taken.withColumn("order", F.xxhash64(F.lit(seed), place[key], "copy")).repartition("order").sortWithinPartitions("order")
            .select(*columns).toDF(*documents.columns))
