"""Passages of benchmark items in documents, by a prefix-filtered set join.

An item is a set of windows of consecutive words, and a window a set of
shorter word shingles.  A document can hold a window only if it has all of
the window's shingles, so the rarest one decides where it pays to look:

1. the documents' shingles that any item has are counted;
2. each window is looked up by its rarest shingle alone, its necessary prefix
   when shingles are ordered by rarity.  A window with a shingle that no
   document has is dropped;
3. where that shingle stands in a document says where the window would have
   to begin and end; both must lie within the text;
4. the window is there if its first and its last shingle stand at these
   places, since together they hold all of its words.

Only places of shared shingles are shuffled, never texts.  Shingles are
compared as 64-bit hashes, two of them for any window longer than a shingle.
All of it is column expressions and joins; Spark broadcasts the items' side
where it is small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.expressions import bind, matches
from sessionmart.llm.storage import stored
from sessionmart.operators.groups import join_group_values

# Runs of ASCII letters, digits and all characters beyond ASCII
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_words(text: Column) -> Column:
    """The words of ``text`` with A to Z in lower case; none if it is null."""
    return matches(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), WORD)


def shingles(words: Column, length: int) -> Column:
    """The places (``at``, from 1) and hashes of every run of ``length`` words."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i, length)).alias("shingle")))).otherwise(F.array())


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Each item's windows as (``item``, ``words``, ``id``): runs of ``window`` words, or all its words if it has fewer."""
    words = bind(lower_words(F.col(text)), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - window + 1, F.lit(1))), lambda i: F.slice(w, i, window))))
    return (items.select(F.col(key).alias("item"), F.explode(words).alias("words")).distinct()
            .withColumn("id", F.xxhash64("words")))


def _covered(spans: Column) -> Column:
    """How many places the spans (``start``, ``length``) cover together."""
    state = lambda end, n: F.struct(end.cast("int").alias("end"), n.cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), state(F.lit(0), F.lit(0)), lambda s, x: bind(
        x["start"] + x["length"] - 1, lambda end: state(
            F.greatest(s["end"], end), s["n"] + F.greatest(F.lit(0), end - F.greatest(s["end"], x["start"] - 1)))),
        lambda s: s["n"])


def find_passages(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", window: int = 10, shingle: int = 5) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` words within passages of items, and those ``items``, sorted.

    A passage is ``window`` consecutive words of an item, or a shorter item as
    a whole.  A null or wordless text has no words, and such an item no
    passages.  Repeated documents are judged alike; items that share a key
    count once, and one without a key is found but not listed.
    """
    row = [F.xxhash64(key, text).alias("d1"), F.xxhash64(text, key).alias("d2")]
    windows = stored(item_windows(items, item_key, item_text, window), "item_windows")
    distinct = windows.groupBy("id").agg(F.first("words").alias("words"))
    # At most ``shingle`` different lengths: windows shorter than a shingle are looked up whole.
    lengths = [r[0] for r in distinct.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect()]
    none = F.array().cast("array<struct<at:int,shingle:bigint>>")
    own = F.coalesce(*[F.when(F.least(F.size("words"), F.lit(shingle)) == n, shingles(F.col("words"), n)) for n in lengths], none)
    first, last = F.try_element_at("own", F.lit(1)), F.try_element_at("own", F.lit(-1))
    parts = stored(distinct.select("id", F.size("words").alias("length"), own.alias("own"))
                   .select("id", "length", first["shingle"].alias("first"), last["shingle"].alias("last"),
                           last["at"].alias("last_at"), F.inline("own")), "window_shingles")
    wanted = stored(parts.select("shingle").distinct(), "item_shingles")

    found = F.concat(none, *[shingles(F.col("words"), n) for n in lengths])
    hits = stored(documents.select(*row, lower_words(F.col(text)).alias("words"))
                  .select("d1", "d2", F.size("words").alias("n_words"), F.inline(found))
                  .join(wanted, "shingle", "left_semi"), "shared_shingles")

    counts = hits.groupBy("shingle").agg(F.count("*").alias("places"))
    rarest = (parts.join(counts, "shingle", "left").groupBy("id", "length", "first", "last", "last_at")
              .agg(F.min(F.struct("places", "at", "shingle")).alias("rarest"), F.count_if(F.col("places").isNull()).alias("absent"))
              .where("absent = 0").select("id", "length", "first", "last", "last_at", F.col("rarest.at").alias("offset"),
                                          F.col("rarest.shingle").alias("shingle")))
    candidates = (hits.join(stored(rarest, "rarest_shingles"), "shingle").withColumn("start", F.col("at") - F.col("offset") + 1)
                  .where("start >= 1 AND start + length - 1 <= n_words"))
    places = hits.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("at").alias("place"),
                         F.col("shingle").alias("there"))

    def standing(rows: DataFrame, part: str, at: Column) -> DataFrame:
        same = (F.col("d1") == F.col("p1")) & (F.col("d2") == F.col("p2"))
        return rows.join(places, same & (at == F.col("place")) & (F.col(part) == F.col("there")), "left_semi")

    passages = standing(standing(candidates, "first", F.col("start")), "last", F.col("start") + F.col("last_at") - 1)
    hit = stored(passages.groupBy("d1", "d2").agg(
        _covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"),
        F.array_sort(F.collect_set("id")).alias("windows")), "passages")
    # Documents with the same windows, copies above all, have the same items: these are listed once.
    listed = (hit.select("windows").distinct().select("windows", F.explode("windows").alias("id"))
              .join(windows.select("id", "item"), "id").groupBy("windows").agg(F.array_sort(F.collect_set("item")).alias("items")))
    judged = join_group_values(hit, listed, ["windows"]).drop("windows")
    nothing = F.array().cast(judged.schema["items"].dataType)
    return (documents.select(F.col(key), *row, F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
            .join(judged, ["d1", "d2"], "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items")))
