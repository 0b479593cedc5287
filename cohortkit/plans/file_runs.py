"""Cleaning every landed file as a run of its own: kept rows, removed records with a reason, and a log.

All files of a batch are handled together, yet no file affects another's rows. A record is removed for the
first reason that applies: it is malformed, its key value is invalid, it repeats an earlier record of its
file, or it has the fellow id of an earlier record that stays. So a file's counts add up to its records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import valid_fellow_id
from cohortkit.functions.common import whole_number
from cohortkit.plans.cleaning import normalise_rows
from cohortkit.plans.runs import new_attempt
from cohortkit.sources.landed import PROCESSED, file_statuses, parse_errors, parse_landed_records, typed_fields
from cohortkit.sources.tables import ROSTER, SURVEY, WEEKLY_LOG

MALFORMED = "malformed_records"
INVALID = "invalid_rows"
COPY = "exact_duplicate_rows"
SAME_FELLOW = "duplicate_fellow_id"
REASONS = (MALFORMED, INVALID, COPY, SAME_FELLOW)


def _invalid() -> Column:
    fields, kind = F.col("fields"), F.col("kind")
    week = whole_number(fields["week_number"])
    return ((kind == ROSTER) & ~valid_fellow_id(fields["fellow_id"])) | ((kind == WEEKLY_LOG) & ~F.coalesce(week.between(1, 12), F.lit(False)))


def checked_records(files: DataFrame) -> DataFrame:
    """Every record of the files to process, with the `reason` why it is removed, null if it stays.

    `files` are those of `file_statuses`. Windows go over the records of one file, which is a single value
    of the input, so no task gets more than files it could already hold.
    """
    new = files.where(F.col("status") == PROCESSED)
    records = parse_landed_records(new.select("file_id", "file_name", "arrived_at", "content"))
    records = records.join(new.select("file_id", "arrived_at", F.col("content_md5").alias("run_id")), "file_id")
    reason = F.when(~F.col("well_formed"), MALFORMED).when(_invalid(), INVALID)
    same = Window.partitionBy("file_id", "reason", "values")
    records = records.withColumn("reason", reason)
    records = records.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("line_no") > F.min("line_no").over(same)), COPY).otherwise(F.col("reason")))
    fellow = F.when(F.col("kind") == ROSTER, F.col("fields")["fellow_id"])
    first = F.min("line_no").over(Window.partitionBy("file_id", "reason", fellow))
    later = F.col("reason").isNull() & fellow.isNotNull() & (F.col("line_no") > first)
    return records.withColumn("reason", F.when(later, SAME_FELLOW).otherwise(F.col("reason")))


def kept_rows(records: DataFrame, kind: str) -> DataFrame:
    """The rows of one table that stay, typed and rewritten as its cleaner does, with `run_id` and their line as `ingest_seq`."""
    received = [F.col("arrived_at").alias("received_at")] if kind == SURVEY else []
    rows = records.where((F.col("kind") == kind) & F.col("reason").isNull())
    return normalise_rows(rows.select("run_id", F.col("line_no").cast("long").alias("ingest_seq"), *typed_fields(kind), *received))


def removed_records(records: DataFrame) -> DataFrame:
    """The quarantine: every removed record with its file, line and reason."""
    return records.where(F.col("reason").isNotNull()).select("run_id", "file_id", "line_no", "kind", "reason", "values")


def file_logs(files: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each file: what became of it, why, and how many records each step removed. Counts are null unless it was processed."""
    counts = records.groupBy("file_id").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REASONS], F.count_if(F.col("reason").isNull()).alias("rows_out"))
    return files.join(counts, "file_id", "left").select(
        "file_id", "file_name", F.col("content_md5").alias("run_id"), "kind", "status", "error", F.col("rows_in").cast("long").alias("rows_in"), *REASONS, "rows_out"
    )


def files_to_rerun(files: DataFrame, ledger: DataFrame, deleted: Column) -> tuple[DataFrame, DataFrame]:
    """Take back the ledger entries for which `deleted` holds.

    Returns the ledger that remains, and what becomes of the files whose content stood in a deleted entry, as
    `file_statuses` says, with the number of their `deleted_entries`.
    """
    deleted = F.coalesce(deleted, F.lit(False))
    remaining = ledger.where(~deleted)
    gone = ledger.where(deleted).groupBy("content_md5").agg(F.count(F.lit(1)).alias("deleted_entries"))
    return remaining, file_statuses(files, remaining).join(gone, "content_md5")


class FileRuns:
    """The stored outputs of file runs: kept rows by table, the quarantine, and a log for each file.

    Every call of `write` makes an attempt with folders of its own and writes its logs last. Readers take each
    file's newest attempt that has a log. So running a file again, on purpose or after a failure, replaces its
    rows and its log and no other file's, and half an attempt is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, files: DataFrame) -> None:
        """Clean and store the files of `file_statuses`. Files that are not processed get a log only.

        `started_at` and `seconds` in a log are those of the whole attempt, which cleans its files together.
        """
        attempt, started = new_attempt(), dt.datetime.now(dt.timezone.utc)
        records = checked_records(files).persist()
        kinds = files.where(F.col("status") == PROCESSED).select("kind").distinct().collect()  # four tables at most
        for kind in sorted(r.kind for r in kinds):
            kept_rows(records, kind).write.parquet(f"{self.root}/clean/{kind}/attempt={attempt}")
        removed_records(records).write.parquet(f"{self.root}/quarantine/attempt={attempt}")
        parse_errors(records).write.parquet(f"{self.root}/parse_errors/attempt={attempt}")
        seconds = (dt.datetime.now(dt.timezone.utc) - started).total_seconds()
        logs = file_logs(files, records).withColumns({"started_at": F.lit(started.isoformat()), "seconds": F.lit(seconds)})
        logs.write.parquet(f"{self.root}/run_logs/attempt={attempt}")
        records.unpersist()

    def logs(self) -> DataFrame:
        """The newest log of every file."""
        logs = self.spark.read.parquet(f"{self.root}/run_logs")
        newest = logs.groupBy("file_id").agg(F.max("attempt").alias("attempt"))
        return logs.join(newest, ["file_id", "attempt"], "left_semi")

    def _current(self, path: str) -> DataFrame:
        newest = self.spark.read.parquet(f"{self.root}/run_logs").where(F.col("status") == PROCESSED)
        newest = newest.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
        return self.spark.read.parquet(f"{self.root}/{path}").join(newest, ["run_id", "attempt"], "left_semi")

    def clean(self, kind: str) -> DataFrame:
        """The kept rows of one table's files."""
        return self._current(f"clean/{kind}")

    def quarantine(self) -> DataFrame:
        return self._current("quarantine")
