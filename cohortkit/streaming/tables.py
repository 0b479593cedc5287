"""Keyed tables maintained from streams: latest attendance per centre-week, the current roster, contacts.

Each is one aggregation whose state Spark keeps in the stream's checkpoint. Only the keys that a batch
touches are written, as plain Parquet, and the newest row of each key is the current table. The state grows
with the number of keys, so on a cluster choose the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.dedup import first_per_group
from cohortkit.plans.centres import valid_log
from cohortkit.plans.cleaning import ROSTER_OUTPUT, clean_roster_rows
from cohortkit.streaming.runner import run_until_caught_up
from cohortkit.streaming.store import BATCH_COLUMN, BatchLog

ATTENDANCE_KEYS = ("alc_code", "week_number")
_LATEST_FIELDS = ("fellows_present", "sessions_held", "geopolitical_zone")


def current_table(aggregated: DataFrame, keys: Sequence[str], state_dir: str) -> DataFrame | None:
    """Take in everything that has arrived and return the newest row of every key, or None before any arrived.

    ``aggregated`` is a streaming aggregation by ``keys``. A replayed batch writes the same rows again.
    """
    changes = BatchLog(aggregated.sparkSession, f"{state_dir}/changes")
    run_until_caught_up(aggregated, changes.write, f"{state_dir}/checkpoint", output_mode="update")
    stored = changes.read()
    if stored is None:
        return None
    rest = F.struct(*[c for c in aggregated.columns if c not in keys])
    return stored.groupBy(*keys).agg(F.max_by(rest, BATCH_COLUMN).alias("_row")).select(*keys, "_row.*").select(aggregated.columns)


def centre_attendance(log: DataFrame) -> DataFrame:
    """Per centre and week: the number of reports and the latest one, which has the largest ingest_seq."""
    latest = F.struct(F.col("ingest_seq").alias("seq"), *[F.col(c) for c in _LATEST_FIELDS])
    return valid_log(log).groupBy(*ATTENDANCE_KEYS).agg(F.count(F.lit(1)).alias("reports"), F.max(latest).alias("latest"))


def attendance_view(current: DataFrame) -> DataFrame:
    return current.select(
        *ATTENDANCE_KEYS, "reports", F.col("latest.seq").alias("latest_ingest_seq"), *[F.col(f"latest.{c}").alias(c) for c in _LATEST_FIELDS]
    )


def current_roster(roster: DataFrame) -> DataFrame:
    """One cleaned row per valid fellow id: the earliest enrolment (null first), then the smallest ingest_seq.

    The row is a minimum, so batches give the same roster in any order.
    """
    d = F.col("enrollment_date")
    return first_per_group(clean_roster_rows(roster), ["fellow_id"], [d.isNotNull(), d, F.col("ingest_seq")]).select(*ROSTER_OUTPUT)
