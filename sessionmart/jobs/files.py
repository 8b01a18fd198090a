"""Jobs over the landed name,gender CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.operators.similar import one_edit_apart
from sessionmart.plans.loads import refresh_from_files
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources import csv_text
from sessionmart.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_gender_files")


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every well-formed landed file."""
    return csv_text.csv_records(_files(spark, data_dir))


def csv_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of landed files that do not hold exactly two fields."""
    return csv_text.csv_line_report(_files(spark, data_dir))


def literal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records split by the plain line-and-comma rules, with no quoting."""
    return csv_text.literal_records(_files(spark, data_dir))


def refreshed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name_gender table after full refreshes from every landed file in order."""
    ws = new_workspace(spark, "name_gender")
    return refresh_from_files(spark, _files(spark, data_dir), ws.table("name_gender"),
                              ws.table_root("name_gender"))


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in the landed files that differ by one typing error, and how many records hold each."""
    records = csv_records(spark, data_dir).groupBy("name").agg(F.count("*").alias("records"))
    pairs = one_edit_apart(records, "name")
    first = records.select(F.col("name").alias("a"), "records")
    second = records.select(F.col("name").alias("b"), F.col("records").alias("similar_records"))
    return pairs.join(first, "a").join(second, "b").select(
        F.col("a").alias("name"), F.col("b").alias("similar_name"), "records", "similar_records")
