"""Versioned storage of cleaning runs: clean rows, quarantine and log under one run id.

A run id is derived from the input's content (its order-independent
fingerprint).  Every run writes a new ``attempt`` folder below its run id
and never deletes anything; readers take the newest attempt of each run id,
so cleaning the same input again supersedes exactly its own version and no
other.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import FELLOW_ID_PATTERN
from cohortkit.plans.audit import table_fingerprint
from cohortkit.plans.cleaning import (
    CleanRun,
    clean_engagement,
    clean_roster,
    clean_survey,
    clean_weekly_log,
    require_columns,
    run_roster_cleaner,
)
from cohortkit.sources.landed import OPTIONAL_COLUMNS
from cohortkit.sources.schemas import TABLE_SCHEMAS
from cohortkit.sources.tables import ENGAGEMENT, ROSTER, SURVEY, WEEKLY_LOG


def content_run_id(df: DataFrame) -> str:
    """A run id from the table's row count and digest; equal tables give equal ids."""
    fp = table_fingerprint({"input": df}).first()
    return f"{fp.row_count}-{int(fp.digest):x}"


def new_attempt() -> str:
    """A folder name for this attempt that sorts after every earlier one."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"a{now}-{uuid.uuid4().hex[:8]}"


def _write_run(df: DataFrame, path: str, run_id: str, attempt: str, fmt: str = "parquet") -> None:
    df.write.format(fmt).save(f"{path}/run_id={run_id}/attempt={attempt}")


def newest_attempts(stored: DataFrame) -> DataFrame:
    """Only the rows of each run id's newest attempt."""
    newest = stored.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return stored.join(newest, ["run_id", "attempt"], "left_semi")


def persist_clean_run(run: CleanRun, input_df: DataFrame, root: str, run_id: str | None = None) -> str:
    """Write the run's clean rows, quarantine and log (JSON) under ``root``; return the run id.

    The log gains the input and output fingerprints, so two runs can be
    compared without reading their rows.
    """
    run_id = run_id or content_run_id(input_df)
    attempt = new_attempt()
    _write_run(run.clean, f"{root}/clean", run_id, attempt)
    if run.quarantine is not None:
        _write_run(run.quarantine, f"{root}/quarantine", run_id, attempt)
    out_fp = table_fingerprint({"output": run.clean}).select(
        F.col("row_count").alias("output_rows"), F.col("digest").cast("string").alias("output_digest")
    )
    in_fp = table_fingerprint({"input": input_df}).select(
        F.col("digest").cast("string").alias("input_digest")
    )
    log = run.log.select(
        "*",
        in_fp.select("input_digest").scalar().alias("input_digest"),
        out_fp.select("output_digest").scalar().alias("output_digest"),
    )
    _write_run(log, f"{root}/logs", run_id, attempt, fmt="json")
    return run_id


class TableRun(NamedTuple):
    """How one table is cleaned and what its log counts.

    ``rejected`` is the condition of rows that are refused before copies are looked for. ``issues`` has the
    conditions that are counted over the clean rows. Both are SQL, and a count without one stays null.
    """

    clean: Callable[[DataFrame], DataFrame]
    rejected: str | None
    issues: Mapping[str, str]


MISSING_CENTRE = {"missing_alc_code": "alc_code is null"}
BLANK_PHONE = {"unrecognisable_phone": "phone_number = ''"}
TABLE_RUNS = {
    ROSTER: TableRun(
        clean_roster,
        f"not coalesce(fellow_id rlike r'{FELLOW_ID_PATTERN}', false)",
        MISSING_CENTRE | {"unparseable_date": "enrollment_date is null"} | BLANK_PHONE,
    ),
    SURVEY: TableRun(clean_survey, None, BLANK_PHONE),
    WEEKLY_LOG: TableRun(clean_weekly_log, "not coalesce(week_number between 1 and 12, false)", MISSING_CENTRE),
    ENGAGEMENT: TableRun(clean_engagement, None, MISSING_CENTRE | {"unparseable_date": "engagement_date is null"}),
}
LOG_SCHEMA = (
    "table_name string, rows_in bigint, rows_out bigint, rows_dropped bigint, rejected_rows bigint, exact_duplicate_rows bigint, "
    "duplicate_fellow_id bigint, missing_alc_code bigint, unparseable_date bigint, unrecognisable_phone bigint, status string, "
    "message string, started_at string, seconds double, input_digest string, output_digest string"
)


def _run_table(spark: SparkSession, name: str, table: DataFrame, root: str, attempt: str) -> tuple[str, dict]:
    """Clean one table, store its rows, and return its run id and the entries of its log."""
    run, schema = TABLE_RUNS[name], [c.split()[0] for c in TABLE_SCHEMAS[name].split(", ")]
    table = require_columns(table, [c for c in schema if c not in OPTIONAL_COLUMNS.get(name, ())])
    run_id = content_run_id(table)
    path = f"{root}/clean/{name}/run_id={run_id}/attempt={attempt}"
    run.clean(table).write.parquet(path)
    stored = spark.read.parquet(path)
    rejected = F.expr(run.rejected) if run.rejected else F.lit(False)
    log = table.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(rejected).alias("rejected_rows")).first().asDict()
    log |= stored.agg(F.count(F.lit(1)).alias("rows_out"), *[F.count_if(F.expr(c)).alias(i) for i, c in run.issues.items()]).first().asDict()
    log["rows_dropped"] = log["rows_in"] - log["rows_out"]
    copies = log["rows_dropped"] - log["rejected_rows"]
    if name == ROSTER:  # some of them are other rows of the same fellow
        distinct = table.where(~rejected).drop("ingest_seq").distinct().count()
        log["duplicate_fellow_id"] = distinct - log["rows_out"]
        copies -= log["duplicate_fellow_id"]
    log["exact_duplicate_rows"] = copies
    if run.rejected is None:
        log["rejected_rows"] = None
    log["input_digest"] = run_id.partition("-")[2]
    log["output_digest"] = content_run_id(stored).partition("-")[2]
    return run_id, log


def clean_all_tables(spark: SparkSession, read: Callable[[str], DataFrame], root: str) -> None:
    """Clean the four tables, each as a run that fails on its own, and store their rows and logs under ``root``.

    ``read`` gives a table by name, with the columns that it really has. A table that cannot be read, lacks
    required columns or fails in any other way leaves a log with the status ERROR and the message, and the
    others are still cleaned. Logs are JSON. A run's id is the digest of its input, so cleaning the same table
    again replaces its own version only; the id of a failed run is ``failed``.
    """
    root = root.rstrip("/")
    for name in TABLE_RUNS:
        attempt, started = new_attempt(), dt.datetime.now(dt.timezone.utc)
        try:
            run_id, log = _run_table(spark, name, read(name), root, attempt)
            log["status"] = "SUCCESS"
        except Exception as error:  # whatever stops one table must not stop the next
            run_id, log = "failed", {"status": "ERROR", "message": f"{type(error).__name__}: {error}"}
        seconds = (dt.datetime.now(dt.timezone.utc) - started).total_seconds()
        log |= {"table_name": name, "started_at": started.isoformat(), "seconds": seconds}
        row = spark.createDataFrame([log], LOG_SCHEMA)
        row.write.json(f"{root}/logs/{name}/run_id={run_id}/attempt={attempt}")


def table_logs(spark: SparkSession, root: str) -> DataFrame:
    """The log of every table's newest attempt, one row for each table."""
    logs = None
    for name in TABLE_RUNS:
        own = spark.read.schema(f"{LOG_SCHEMA}, run_id string, attempt string").json(f"{root.rstrip('/')}/logs/{name}")
        logs = own if logs is None else logs.unionByName(own)
    newest = logs.groupBy("table_name").agg(F.max("attempt").alias("attempt"))
    return logs.join(newest, ["table_name", "attempt"], "left_semi")


def stored_runs(spark, root: str) -> DataFrame:
    """The log of every stored run id's newest attempt, one row per run id."""
    return newest_attempts(spark.read.json(f"{root}/logs"))


def stored_clean(spark, root: str) -> DataFrame:
    """The clean rows of every stored run id's newest attempt."""
    return newest_attempts(spark.read.parquet(f"{root}/clean"))


def clean_and_persist_roster(roster: DataFrame, root: str) -> str:
    """Clean the roster and store the run; returns its run id."""
    return persist_clean_run(run_roster_cleaner(roster), roster, root)
