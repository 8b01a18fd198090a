"""Row-count checks that gate a build.

A check counts the rows of a table or view (``CountCheck``), or runs a SQL
query returning one number (``SqlCheck``), and passes when the number is at
least its minimum.  All checks of a list are counted in one Spark job (a
union of single-row aggregates), and the report is a small DataFrame:
``check_name, observed, minimum, passed``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = ("check_name", "observed", "minimum", "passed")


@dataclass(frozen=True)
class CountCheck:
    """``table`` must hold at least ``minimum`` rows; ``name`` labels the check."""

    name: str
    table: str
    minimum: int = 1

    def observed(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table).agg(F.count(F.lit(1)).alias("observed"))


@dataclass(frozen=True)
class SqlCheck:
    """A Spark SQL query returning one number (such as a row count) that must be at least ``minimum``."""

    name: str
    sql: str
    minimum: int = 1

    def observed(self, spark: SparkSession) -> DataFrame:
        result = spark.sql(self.sql)
        return result.select(F.col(result.columns[0]).cast("long").alias("observed"))


def count_report(spark: SparkSession, checks: Sequence[CountCheck | SqlCheck]) -> DataFrame:
    """One report row per check, counted in a single job."""
    parts = [
        c.observed(spark).select(F.lit(c.name).alias("check_name"), "observed",
                                 F.lit(c.minimum).cast("long").alias("minimum"))
        for c in checks
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("observed") >= F.col("minimum"))


def run_checks(spark: SparkSession, checks: Sequence[CountCheck | SqlCheck]) -> list[dict]:
    """Evaluate the checks and return their report rows (one small collect)."""
    if not checks:
        return []
    return [r.asDict() for r in count_report(spark, checks).collect()]
