"""Quality rules: is a text distributed like its language?

For every document the shares of character classes and of the commonest
words are compared with those of its language in the corpus, by
Jensen-Shannon distance.  Shouting, symbol soup, tables and lists of names
all move far from it, whatever the language.  Short texts vary by chance, so
each comparison has a minimum length.

A document of unknown language is compared with every language found in the
corpus and judged by the one that suits it best.

All of it is DataFrame operations.  A text is scanned once, for its counts;
the references are sums of those counts per language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.expressions import WORD, bind, matches
from sessionmart.llm.storage import stored

# Character classes that are counted by removal; "other" is what remains.
CLASSES = {"upper": "[A-Z]++", "lower": "[a-z]++", "digit": "[0-9]++", "stop": "[.,;:!?'\"()-]++"}
# The commonest words of English, German, French and Spanish text.
COMMON_BY_LANGUAGE = (("the", "of", "and", "to", "in", "is"), ("der", "die", "und", "das", "ein"),
                      ("le", "la", "les", "des", "et"), ("el", "los", "que", "y", "de", "en"))
COMMON_WORDS = tuple(word for words in COMMON_BY_LANGUAGE for word in words)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more."""
    windows = bind(words, lambda w: F.transform(
        F.arrays_zip(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), F.slice(w, 3, F.greatest(F.size(w), F.lit(1)))),
        lambda x: F.xxhash64(x)))
    # the last two have no three words
    windows = bind(windows, lambda h: F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))))

    def places(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = bind(ordered, lambda o: F.zip_with(o, F.concat(F.slice(o, 2, F.size(o)), F.slice(o, 1, 1)), lambda a, b: F.when(
            a["x"] == b["x"], F.array(a["i"], b["i"]))))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(again, lambda p: p.isNotNull()))))

    def covered(p: Column) -> Column:
        # each place adds the words up to the next one, three at most
        gaps = F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda s, x: s + x)

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        bind(places(h), covered)))


def text_counts(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document its counts: words, characters in words, symbols, repeated lines and words, classes, common words."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias("key"), F.col(lang).alias("lang"), value.alias("text"))

    def without(chars: str) -> Column:
        return F.length("text") - F.length(F.regexp_replace("text", chars, ""))

    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    of_words = bind(matches(F.col("text"), WORD), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.array(*[F.size(w) - F.size(F.array_remove(w, c)) for c in COMMON_WORDS]).alias("common")))
    return rows.select(
        "key", "lang", of_words.alias("w"), without(r"[\x20\x09-\x0D]++").alias("blanks"), F.length("text").alias("chars"),
        without("[#*$%&|<>]++").cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(*[without(c) for c in CLASSES.values()]).alias("classes")).select(
        "key", "lang", "w.*", (F.col("chars") - F.col("blanks")).cast("long").alias("word_chars"), "n_symbols",
        "n_dup_lines", "classes")


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of a total, with the rest as the last share."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x)
    return F.transform(F.concat(counts, F.array(rest)), lambda x: x / total)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""
    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2), F.lit(0.0), lambda s, x: s + x)))


def _guess() -> Column:
    """The number of the language whose commonest words a text has most of; null without any."""
    hits, at = [], 0
    for number, words in enumerate(COMMON_BY_LANGUAGE):
        hits.append(F.struct(sum(F.col("common")[at + i] for i in range(len(words))).alias("n"), F.lit(number).alias("of")))
        at += len(words)
    return bind(F.array_max(F.array(*hits)), lambda most: F.when(most["n"] > 0, most["of"]))


def judge_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    most_characters: float = 0.2, most_words: float = 0.2, least_chars: int = 200,
                    least_words: int = 100) -> DataFrame:
    """One row per document: ``key``, its counts, both distances from its language, and ``typical``.

    A text is typical unless it has ``least_chars`` characters in words and
    its character classes are further than ``most_characters`` from its
    language, or ``least_words`` words and its common words further than
    ``most_words``.  Null texts count as empty, which is typical.

    A document of unknown (null) language gets the distances from the
    language that suits it best: one named in the corpus, or one told by its
    commonest words, so that languages no document names are there as well.
    """
    counts = stored(text_counts(documents, key, text, lang), "text_counts")

    def sums(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i]) for i in range(size)])

    def usual(of: Column) -> DataFrame:
        return counts.groupBy(of.alias("of")).agg(F.struct(
            _shares(sums("classes", len(CLASSES)), F.greatest(F.sum("word_chars"), F.lit(1))).alias("classes"),
            _shares(sums("common", len(COMMON_WORDS)), F.greatest(F.sum("n_words"), F.lit(1))).alias("words")).alias("usual"))

    languages = usual(F.col("lang"))
    # One row, with an entry per language.
    every = languages.union(usual(_guess().cast("string"))).where("of IS NOT NULL").agg(F.collect_list("usual").alias("every"))
    rows = counts.join(languages, F.col("lang").eqNullSafe(F.col("of"))).crossJoin(F.broadcast(every))
    long = lambda c: F.col(c).cast("array<bigint>")

    def distances(own: Column) -> Column:
        def from_language(language: Column) -> Column:
            both = F.struct(
                F.when(F.col("word_chars") >= least_chars, divergence(own["classes"], language["classes"])).alias("characters"),
                F.when(F.col("n_words") >= least_words, divergence(own["words"], language["words"])).alias("words"))
            return bind(both, lambda d: F.struct(F.greatest(
                F.coalesce(d["characters"], F.lit(0.0)) / most_characters,
                F.coalesce(d["words"], F.lit(0.0)) / most_words).alias("furthest"), d["characters"].alias("characters"),
                d["words"].alias("words")))
        compared = F.when(F.col("lang").isNull() & (F.size("every") > 0), F.col("every")).otherwise(F.array("usual"))
        return F.array_min(F.transform(compared, from_language))

    own = F.struct(_shares(long("classes"), F.greatest("word_chars", F.lit(1))).alias("classes"),
                   _shares(long("common"), F.greatest("n_words", F.lit(1))).alias("words"))
    rows = rows.withColumn("nearest", bind(own, distances)).withColumns(
        {"characters": F.col("nearest.characters"), "words": F.col("nearest.words")})
    typical = ~((F.coalesce("characters", F.lit(0.0)) > most_characters) | (F.coalesce("words", F.lit(0.0)) > most_words))
    return rows.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       F.col("characters").alias("character_distance"), F.col("words").alias("word_distance"),
                       typical.alias("typical"))
