"""Intermediate results in the shared folder, where they outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sessionmart.sinks.workspace import fresh_name, shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/{fresh_name(name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
