"""Intermediate tables of one run, in a folder of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.runtime import work_dir

#: Rows of a few numbers each that are sent to every task instead of shuffling a large table.
FEW_ROWS = 2_000_000


class Scratch:
    """A new folder in the cluster's shared checkpoint folder, in which results are written and read again."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root = spark, work_dir(spark, purpose)
        self._own: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        self._own.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        if name in self._own:
            self._own.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def few(rows: DataFrame, limit: int = FEW_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if a count shows that it is small; a larger one is joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= limit else rows
