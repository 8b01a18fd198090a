"""Landed ``name,gender`` CSV files, parsed with Spark's own expressions.

Files arrive as rows of ``name_gender_files`` (file_name, fetched_at, body).
A body is parsed in place with array and regular-expression functions, so
the work stays in the JVM and each file is handled by the task that reads
its row, with no shuffle:

* strip white space around the whole text, split it at LF, drop one
  trailing CR per line and skip empty lines;
* the first remaining line is the header; every other line is a record;
* fields are separated by commas; a field that starts with a double quote
  runs to the closing quote, may hold commas, and ``""`` inside stands for
  one quote; field text is otherwise kept exactly, and an empty field is
  the empty string;
* a file is well-formed when every record has exactly two fields.

``read_landed_csv`` reads real CSV files from storage with Spark's CSV
reader and a declared two-column schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.schemas import NAME_GENDER

# White space as Python's str.strip() sees it: Unicode white space plus the
# four information separators.
STRIP = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# A quoted field: opening quote at the start of a field, then up to the
# closing quote (doubled quotes inside), or to the end if it never closes.
# Possessive repeats never step back, so a field may be of any length.
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+(?:"|$)'
_QUOTED = r'"(?:[^"]++|"")*+"[^,]*'
_UNCLOSED = r'"(?:[^"]++|"")*+'
_PLAIN = r'[^,"][^,]*'
# A record of exactly two fields; group 1 and 2 are their raw text.
TWO_FIELDS = rf"(?s)^({_QUOTED}|{_PLAIN}|),({_QUOTED}|{_UNCLOSED}|{_PLAIN}|)$"
# Raw quoted field: group 1 inside the quotes, group 2 text after the closing quote.
_UNQUOTE = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def strip_text(body: Column) -> Column:
    return F.regexp_replace(body, STRIP, "")


def record_lines(body: Column) -> Column:
    """The record lines of a body: header and empty lines removed, one trailing CR dropped."""
    lines = F.split(strip_text(body), "\n", -1)
    lines = F.transform(lines, lambda line: F.regexp_replace(line, r"\r\z", ""))
    lines = F.filter(lines, lambda line: line != F.lit(""))
    return F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def field_count(line: Column) -> Column:
    """Number of fields of a record line, with quoted commas not counting."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "$1")
    return F.size(F.split(unquoted, ",", -1))


def field_value(raw: Column) -> Column:
    """The text of a raw field: quotes removed and ``""`` turned into ``"``."""
    inner = F.replace(F.regexp_extract(raw, _UNQUOTE, 1), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), F.concat(inner, F.regexp_extract(raw, _UNQUOTE, 2))) \
        .otherwise(raw)


def checked_files(files: DataFrame) -> DataFrame:
    """Each file with its record lines and whether every record has two fields."""
    return (files.select("file_name", "fetched_at", record_lines(F.col("body")).alias("records"))
            .withColumn("well_formed",
                        F.forall("records", lambda line: field_count(line) == F.lit(2))))


def csv_records(files: DataFrame) -> DataFrame:
    """One row per record of each well-formed file: file_name, record_no, name, gender.

    A malformed file yields no rows at all.
    """
    rows = (checked_files(files).where("well_formed")
            .select("file_name", F.posexplode("records").alias("pos", "line")))
    return rows.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        field_value(F.regexp_extract("line", TWO_FIELDS, 1)).alias("name"),
        field_value(F.regexp_extract("line", TWO_FIELDS, 2)).alias("gender"),
    )


def csv_line_report(files: DataFrame) -> DataFrame:
    """Every record whose field count is not 2: file_name, record_no, line, fields."""
    rows = checked_files(files).select("file_name", F.posexplode("records").alias("pos", "line"))
    return (rows.select("file_name", (F.col("pos") + 1).cast("int").alias("record_no"),
                        "line", field_count(F.col("line")).cast("int").alias("fields"))
            .where(F.col("fields") != 2))


def literal_records(files: DataFrame) -> DataFrame:
    """The plain rules: strip, split at LF, drop the first piece, split at every comma.

    No quoting and no CR handling: a CR stays at the end of the last part,
    and an empty interior line has one part.  A file passes only if every
    piece gives exactly two parts; otherwise it yields no rows.
    """
    pieces = F.split(strip_text(F.col("body")), "\n", -1)
    lines = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    checked = files.select("file_name", lines.alias("lines")).where(
        F.forall("lines", lambda p: F.size(F.split(p, ",", -1)) == F.lit(2)))
    rows = checked.select("file_name", F.posexplode("lines").alias("pos", "piece"))
    parts = F.split(F.col("piece"), ",", -1)
    return rows.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                       parts.getItem(0).alias("name"), parts.getItem(1).alias("gender"))


def read_landed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read landed two-column CSV files; each file's header line is skipped.

    The schema is declared, quotes and doubled quotes are honoured, and a
    line with a wrong field count fails the read.  Empty fields are read as
    empty strings.  Adds ``file_name`` from the file each row came from.
    """
    df = (spark.read.schema(NAME_GENDER)
          .option("header", True)
          .option("mode", "FAILFAST")
          .option("escape", '"')
          .option("enforceSchema", True)
          .csv(paths))
    return (df.select(F.coalesce("name", F.lit("")).alias("name"),
                      F.coalesce("gender", F.lit("")).alias("gender"),
                      F.col("_metadata.file_path").alias("file_name")))
