"""Intermediate tables of one run in the cluster's shared folder.

Writing a table cuts its lineage, so that a lost executor costs no more than
the running step, and tells Spark its size, from which joins are planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridscout.session import new_work_path


class Scratch:
    """Tables written by one run; ``drop`` removes one that the run itself wrote."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_path(spark, name)
        self._paths: dict[int, str] = {}
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        path = self._paths.pop(id(kept))
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
