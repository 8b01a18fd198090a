"""Survey-score jobs: key checks and score conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.functions.numeric import cast_double, null_if
from sessionmart.operators.keys import key_violations
from sessionmart.plans import summary
from sessionmart.schemas import NPS
from sessionmart.sinks import tables
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.tables import read_table

SURVEY_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS row_count FROM nps GROUP BY id HAVING id IS NULL OR count(*) > 1"""

SCORES_AS_DOUBLE_SQL = "SELECT id, score, CAST(score AS DOUBLE) AS score_value FROM nps"

NONZERO_SCORES_SQL = "SELECT id, score, nullif(score, 0) AS score_nonzero FROM nps"


SURVEY_TABLE_SQL = "SELECT id, created_at, score FROM nps WHERE id IS NOT NULL"


def survey_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the survey table's not-null primary key on ``id``."""
    return key_violations(read_table(spark, data_dir, "nps"), "id")


def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey table as declared, created once and filled; rows without an id are refused."""
    ws = new_workspace(spark, "survey")
    table, root = ws.table("nps"), ws.table_root("nps")
    tables.create_table(spark, table, NPS, root)
    rows = read_table(spark, data_dir, "nps").where(F.col("id").isNotNull())
    tables.append_rows(rows.select(*[F.col(f.name).cast(f.dataType) for f in NPS.fields]), table)
    tables.create_table(spark, table, NPS, root)  # as the next scheduled run would; the rows stay
    return spark.table(table)


def scores_as_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey score with its value as a double."""
    nps = read_table(spark, data_dir, "nps")
    return nps.select("id", "score", cast_double("score").alias("score_value"))


def nonzero_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey score, with zero turned into null."""
    nps = read_table(spark, data_dir, "nps")
    return nps.select("id", "score", null_if("score", 0).alias("score_nonzero"))


def promoter_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's net promoter score with its 95% interval."""
    return summary.promoter_score_intervals(read_table(spark, data_dir, "nps"))
