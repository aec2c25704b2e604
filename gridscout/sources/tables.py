"""Parquet tables of a data folder, read with their declared schemas.

Reading with a declared schema (not inference) keeps every job's input types
fixed, lets Catalyst prune columns and push filters into the Parquet scan, and
makes a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridscout.schemas import TABLES
from gridscout.session import path_join


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    path = path_join(base_dir, f"{name}.parquet")
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
