"""Corpus jobs: each is a function of ``(spark, data_dir)`` over the tables of a folder.

Classifier jobs learn from the ``labels`` of four fifths of the documents,
chosen by a checksum of ``doc_id``; the rest is marked ``held_out``, so the
accuracy on unseen documents can be read off the result.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.llm import decontamination, embeddings, mixing, packing, passages, pii, quality, rules, secrets, simhash, toxicity, whitening
from sessionmart.llm.storage import stored
from sessionmart.sources.tables import read_table


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


log = logging.getLogger(__name__)

BENCHMARK_PASSAGES_SQL = r"""
WITH items AS (
  SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
windows AS (
  SELECT DISTINCT item_id, w[p:p + 9] AS words FROM (SELECT item_id, w, unnest(range(1, greatest(len(w) - 8, 2))) AS p FROM items)
  WHERE len(w) > 0),
docs AS (
  SELECT row_number() OVER () AS d, doc_id,
         coalesce(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS w FROM documents),
places AS (
  SELECT d, p, w[p:p + m - 1] AS words
  FROM (SELECT d, w, m, unnest(range(1, len(w) - m + 2)) AS p FROM docs, (SELECT DISTINCT len(words) AS m FROM windows))),
found AS (SELECT d, p, len(words) AS m, item_id FROM places JOIN windows USING (words)),
hits AS (SELECT d, count(DISTINCT place) AS n FROM (SELECT d, unnest(range(p, p + m)) AS place FROM found) GROUP BY d),
listed AS (
  SELECT d, count(*) AS n, string_agg(item, ',' ORDER BY item) AS ids FROM (SELECT DISTINCT d, item_id::VARCHAR AS item FROM found)
  GROUP BY d)
SELECT doc_id, len(w) AS n_words, coalesce(h.n, 0) AS n_hit, coalesce(l.n, 0) AS n_items, sha256(coalesce(ids, '')) AS items_sha256,
       h.n IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits h USING (d) LEFT JOIN listed l USING (d)"""


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def _verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, from statistics of its whole text."""
    statistics = stored(quality.with_statistics(read_table(spark, data_dir, "documents"), keep=["doc_id"]),
                        "statistics")
    model = quality.fit_quality(statistics, read_table(spark, data_dir, "labels").where(~_held_out()))
    return _verdicts(quality.score_quality(statistics, model, score="score"), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, from its most toxic word."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~_held_out()))
    return _verdicts(toxicity.score_toxicity(documents, model, name="score", keep=["doc_id"]), 0.5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document its near-duplicates lead to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates under its label, their group, and whether it stands for the group."""
    found = embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(False)).alias("kept"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of ten words that a benchmark item has too, and in how many items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of each vector, fitted on the vectors as they lie on a grid of 1/64."""
    found = whitening.whiten_vectors(read_table(spark, data_dir, "embeddings"), components=16)
    return found.select("vec_id", "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened",
                        "explained", "identity_error")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token pieces in sequences of 2048, with a checksum of each piece's tokens.

    ``tokenizer`` is a byte-level BPE file; by default ``byte_bpe_50k.json``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3, 1, 2 in turn and repeats them up to twice."""
    sizes = stored(mixing.document_sizes(read_table(spark, data_dir, "documents")), "sizes")
    return mixing.mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                            (F.col("copies") * F.col("size")).alias("taken"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document, or an earlier place in it, already has."""
    found = passages.without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", "removed_sentences")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts per kind and a checksum of those told by their form."""
    spans = F.col("spans")

    def of(*kinds: str) -> Column:
        numbers = [list(secrets.PATTERNS).index(k) for k in kinds]
        return F.filter(spans, lambda s: s["kind"].isin(numbers))

    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in secrets.BY_FORM],
                        F.sha2(secrets.span_text(of(*secrets.BY_FORM)), 256).alias("base_sha256"),
                        secrets.span_text(spans).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats per document, and whether it is long, varied and typical enough to keep."""
    judged = rules.judge_documents(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"),
                         "character_distance", "word_distance")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal numbers, addresses and dates replaced by pseudonyms of the same format.

    The key that decides the pseudonyms, and undoes them, comes from the setting ``spark.sessionmart.pseudonymKey``.
    """
    key = spark.conf.get("spark.sessionmart.pseudonymKey", None)
    if key is None:
        log.warning("spark.sessionmart.pseudonymKey is unset: whoever knows this library can undo the pseudonyms")
        key = "corpus"
    return pii.pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
