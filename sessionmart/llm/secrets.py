"""Finding credentials, including those that only their surroundings give away.

Some strings are secrets by their form: values assigned to names like
``password``, cloud access keys, long hexadecimal keys.  Others are weak
candidates: a user name, a random-looking string or a server address alone
says little, but together, close to each other, they are a working login.
Weak candidates are therefore joined with the parts that complement them, by
document and distance, and reported only where such a part lies within the
same scope:

* a user or key name next to a secret,
* a random-looking string next to a user name, key name or access key,
* an address next to both.

All of it is DataFrame operations.  The texts are scanned where they are;
only positions are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.llm.expressions import between, matches
from sessionmart.llm.storage import stored

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kinds in the order in which spans of equal start are listed; the first three count by their form alone.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "identifier": r"""(?<![A-Za-z0-9])(?i:user(?:_?name|_?id)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
    "secret": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}",
    "endpoint": r"""(?<![A-Za-z0-9])(?:[A-Za-z][A-Za-z0-9+.-]{1,9}+://[^\x20\x09-\x0D"'<>]+|(?i:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,})""",
}
BY_FORM = ("assign", "access", "hex")
IDENTIFIERS, SECRETS = ("access", "identifier"), ("assign", "hex", "secret")


def _counts(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is a candidate."""
    if kind == "assign":
        return F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6
    if kind == "secret":
        return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return F.lit(True)


def _candidates_of(kind: str, text: Column) -> Column:
    pattern, number = PATTERNS[kind], list(PATTERNS).index(kind)
    pairs = F.zip_with(between(text, pattern), matches(text, pattern), lambda gap, match: F.struct(
        F.lit(number).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"),
        _counts(kind, match).alias("counts")))
    return F.when(text.rlike(pattern), F.filter(pairs, lambda p: p["size"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,gap:int,size:int,counts:boolean>>"))


def _candidates(text: Column) -> Column:
    """An array per text: the kind of each match, the length before it since the last one, and its own length."""
    return F.concat(*[_candidates_of(kind, text) for kind in PATTERNS])


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 500) -> DataFrame:
    """One row per document: ``key``, ``body`` (a hash of its text) and ``spans``, sorted by start, then kind.

    A span has ``kind`` (a place in ``PATTERNS``), ``start`` and ``end`` in
    characters, end exclusive, and ``clear``, the end of what earlier spans
    cover.  Null texts count as empty.  Repeated rows are searched each.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("body"), _candidates(value).alias("found"))
                  .withColumn("row", F.monotonically_increasing_id()), "secret_candidates")
    in_order = Window.partitionBy("row", "kind").orderBy("place")
    parts = (rows.select("row", F.posexplode("found").alias("place", "m")).select("row", "place", "m.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order))
             .where("counts").select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))
    parts = stored(parts, "secret_parts")
    kinds = list(PATTERNS)

    def of(*names):
        return parts.where(F.col("kind").isin([kinds.index(n) for n in names]))

    def near(weak: DataFrame, names: tuple[str, ...]) -> DataFrame:
        # Parts meet by stretches as long as the scope, and each part also stands in the stretches beside its own.
        others = of(*names).select(F.col("row").alias("r"), F.col("start").alias("s"), F.explode(
            F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("start") / scope) + 1)).alias("stretch"))
        return weak.join(others, (F.col("row") == F.col("r")) & (F.floor(F.col("start") / scope) == F.col("stretch"))
                         & (F.abs(F.col("start") - F.col("s")) <= scope), "left_semi")

    spans = (of(*BY_FORM).unionByName(near(of("identifier"), SECRETS)).unionByName(near(of("secret"), IDENTIFIERS))
             .unionByName(near(near(of("endpoint"), IDENTIFIERS), SECRETS)))
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = (spans.withColumn("clear", F.coalesce(F.max("end").over(earlier), F.lit(0)))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "clear"))).alias("spans")))
    return rows.select("key", "body", "row").join(spans, "row", "left").select(
        F.col("key").alias(key), "body", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kind = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])), ",")


def redact_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 500,
                   mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    found = (find_secrets(documents, key, text, scope).where(F.size("spans") > 0)
             .select(F.col(key).alias("__key"), F.col("body").alias("__body"), F.col("spans").alias("__spans"))
             .dropDuplicates(["__key", "__body"]))
    rows = documents.join(found, documents[key].eqNullSafe(F.col("__key")) & (F.xxhash64(documents[text]) == F.col("__body")), "left")
    value, spans = documents[text], F.col("__spans")
    # A span that starts inside an earlier one only extends what is cut.
    pieces = F.transform(spans, lambda s: F.when(s["start"] >= s["clear"], F.concat(
        value.substr(s["clear"].cast("int") + 1, (s["start"] - s["clear"]).cast("int")), F.lit(mark))).otherwise(""))
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    clean = F.concat(F.array_join(pieces, ""), value.substr(end.cast("int") + 1, F.length(value)))
    return rows.select(*[F.when(spans.isNull(), value).otherwise(clean).alias(text) if c == text else documents[c]
                         for c in documents.columns])
