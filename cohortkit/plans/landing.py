"""Newly landed files merged into the programme's tables, from which the analyses then read.

A table's own rows come first, in load order, then the records of the files that are new, in the order
of arrival. The table's cleaner decides over all of them together which stay. What stays is written to
a tables folder of its own, in the layout of the raw tables, so every analysis runs on it as it runs on
those. `file_id` and `line_no` say which record a row came from; both are null for rows of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.common import as_col
from cohortkit.plans import cleaning
from cohortkit.sources.landed import PROCESSED, file_statuses, parse_landed_records, typed_fields
from cohortkit.sources.tables import ENGAGEMENT, INGEST_LEDGER, ROSTER, SURVEY, WEEKLY_LOG, Tables, read_table, table_path

ORIGIN = ("file_id", "line_no")
ACTIVITY = (SURVEY, WEEKLY_LOG, ENGAGEMENT)
ALL_KINDS = (ROSTER, *ACTIVITY)

_CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    ROSTER: lambda rows: cleaning.clean_roster_earliest(rows, carried=ORIGIN),
    SURVEY: cleaning.clean_survey,
    WEEKLY_LOG: lambda rows: cleaning.clean_weekly_log(rows, carried=ORIGIN),
    ENGAGEMENT: lambda rows: cleaning.clean_engagement(rows, carried=ORIGIN),
}


def landed_rows(files: DataFrame, decisions: DataFrame, kind: str) -> DataFrame:
    """The well-formed records of new files of one kind, as that table's columns, with their origin and arrival.

    `decisions` has `file_id`, `kind` and `status` of every file, so that only these files are parsed.
    """
    new = decisions.where((F.col("status") == PROCESSED) & (F.col("kind") == kind)).select("file_id")
    chosen = files.join(new, "file_id", "left_semi")
    records = parse_landed_records(chosen).where("well_formed").join(chosen.select("file_id", "arrived_at"), "file_id")
    received = [F.col("arrived_at").alias("received_at")] if kind == SURVEY else []
    return records.select(*typed_fields(kind), *received, "arrived_at", *ORIGIN)


def with_landed(table: DataFrame, landed: DataFrame) -> DataFrame:
    """The table's rows and the landed ones, whose `ingest_seq` goes on after the table's in order of arrival.

    Numbers of landed rows have gaps, because every task numbers its own range of them. Write the result
    before using it twice: another evaluation may number the same rows otherwise.
    """
    last = table.agg(F.max("ingest_seq")).first()[0] or 0
    order = ["arrived_at", *ORIGIN]
    numbered = landed.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = numbered.withColumn("ingest_seq", F.monotonically_increasing_id() + F.lit(last + 1)).drop("arrived_at")
    own = table.withColumns({"file_id": F.lit(None).cast("long"), "line_no": F.lit(None).cast("int")})
    return own.unionByName(numbered)


def publish(spark: SparkSession, tables: Tables, kinds: tuple[str, ...], folder: str) -> Tables:
    """Merge new files of the given kinds into their tables and write these to `folder`.

    Returns the tables to read from now on: those in `folder`, and every other one from where it was. A
    written table has one row for each row that stays, cleaned, with dates as text as in the raw tables.
    The ledger is written last, with an entry for each file that was used, so publishing again uses no
    file twice.
    """
    statuses = file_statuses(tables.landed_files, tables.ledger).select("file_id", "file_name", "content_md5", "kind", "status")
    path = f"{folder.rstrip('/')}/file_statuses"
    statuses.write.parquet(path)
    decisions = spark.read.parquet(path)
    for kind in kinds:
        clean = _CLEANERS[kind](with_landed(tables.get(kind), landed_rows(tables.landed_files, decisions, kind)))
        dates = {name: as_col(name).cast("string") for name, t in clean.dtypes if t == "date"}
        clean.withColumns(dates).write.parquet(table_path(folder, kind))
    used = decisions.where((F.col("status") == PROCESSED) & F.col("kind").isin(*kinds))
    extended_ledger(tables.ledger, used).write.parquet(table_path(folder, INGEST_LEDGER))
    return tables.replaced({name: read_table(spark, folder, name) for name in (*kinds, INGEST_LEDGER)})


def extended_ledger(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """The ledger with a new entry, numbered after the others, for each of the files."""
    last = ledger.agg(F.max("entry_id")).first()[0] or 0
    entry = (F.monotonically_increasing_id() + F.lit(last + 1)).alias("entry_id")
    return ledger.unionByName(files.select(entry, "content_md5", "file_name", F.localtimestamp().alias("processed_at"), F.lit(PROCESSED).alias("status")))


def loaded_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The published roster: one row for each fellow, with the record it came from."""
    rows = spark.read.parquet(table_path(folder, ROSTER)).withColumn("enrollment_date", F.col("enrollment_date").cast("date"))
    return rows.select(*[c for c in cleaning.ROSTER_OUTPUT if c != "ingest_seq"], *ORIGIN)


def loaded_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each row of the published survey, weekly log and engagements: where it came from."""
    found = None
    for kind in ACTIVITY:
        own = F.when(F.col("file_id").isNull(), F.col("ingest_seq")).alias("ingest_seq")
        rows = spark.read.parquet(table_path(folder, kind)).select(F.lit(kind).alias("table_name"), own, *ORIGIN)
        found = rows if found is None else found.unionByName(rows)
    return found
