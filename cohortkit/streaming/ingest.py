"""Incremental ingest of landed files: detect, skip seen content, clean, store, record.

Each micro-batch of landed files is handled in four steps:

1. fingerprint every file and find its table from the header;
2. decide its status: ``skipped_duplicate`` when the ledger (the initial
   ledger plus entries written by earlier batches) knows its content or an
   earlier file with the same content is processed in this batch;
   ``rejected`` when its kind is unknown, its name is not ``.csv`` or no
   record follows the header; otherwise ``processed``;
3. parse the processed files, report records that do not parse cleanly, and
   clean each file as a run of its own: kept rows, quarantine and a log, as
   ``plans.file_runs`` says;
4. append the processed hashes to the ledger, after the outputs are written.

A replayed batch repeats the same decisions, because it reads only ledger
entries of earlier batches, and rewrites the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.file_runs import FileRuns
from cohortkit.sources.landed import PROCESSED, file_statuses
from cohortkit.streaming.store import BatchLog


class LandedFileIngest:
    """The state and outputs of the landed-file ingest, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, initial_ledger: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial_ledger = initial_ledger
        self.ledger = BatchLog(spark, f"{self.root}/ledger")
        self.files = BatchLog(spark, f"{self.root}/files")
        self.runs = FileRuns(spark, self.root)

    def known_hashes(self, before: int) -> DataFrame:
        known = self.initial_ledger.select("content_md5")
        added = self.ledger.read(before=before)
        return known if added is None else known.unionByName(added.select("content_md5"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decided = file_statuses(batch, self.known_hashes(batch_id)).persist()
        processed = decided.where(F.col("status") == PROCESSED)
        self.runs.write(decided)
        self.files.write(decided.select("file_id", "file_name", "content_md5", "kind", "status", "rows_in"), batch_id)
        self.ledger.write(
            processed.select(
                "content_md5",
                "file_name",
                F.localtimestamp().alias("processed_at"),
                F.lit(PROCESSED).alias("status"),
            ),
            batch_id,
        )
        decided.unpersist()

    def results(self) -> DataFrame | None:
        files = self.files.read()
        return None if files is None else files.drop("batch_id")
