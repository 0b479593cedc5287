"""Exactly-once storage for ``foreachBatch`` streaming jobs on plain Parquet.

Structured Streaming records which input files make up each micro-batch
before running it, and replays a batch with the same id and the same input
after a failure.  ``BatchLog`` turns that into exactly-once output: each batch
writes its rows into its own ``batch_id=N`` partition, replacing only that
partition.  A replay rewrites identical rows; readers see the union of all
batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        # A partitioned table without rows, such as after a first batch of unusable keys, has no files.
        if any(reason in str(err) for reason in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def _write_subfolder(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the folder ``path`` with ``df``.

    Writing each batch or version into its own folder, never into the table
    root the batch reads from, keeps reads and the write apart.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class BatchLog:
    """An append-only table with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as batch ``batch_id``, replacing whatever an earlier attempt stored.

        ``partition_by`` adds partition columns below the batch, so readers can
        prune on them.
        """
        _write_subfolder(df, f"{self.path.rstrip('/')}/{BATCH_COLUMN}={batch_id}", self.partition_by)

    def read(self, before: int | None = None) -> DataFrame | None:
        """All stored batches (only those before ``before`` when given), or None if there are none."""
        df = _read_if_present(self.spark, self.path)
        if df is not None and before is not None:
            df = df.where(F.col(BATCH_COLUMN) < before)
        return df
