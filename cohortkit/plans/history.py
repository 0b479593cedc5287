"""How fellows' records changed: between landed roster exports, and between two versions of the clean roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import valid_fellow_id
from cohortkit.operators.dedup import first_per_group
from cohortkit.plans.cleaning import ROSTER_OUTPUT
from cohortkit.sources.landed import kind_of, parse_landed_records, with_header
from cohortkit.sources.tables import ROSTER

#: The values whose change makes a new version of a fellow's record.
VERSIONED = ("alc_code", "cohort_number", "track", "completion_status", "certification_status")


def fellow_record_history(files: DataFrame, versioned: Sequence[str] = VERSIONED) -> DataFrame:
    """One row for each version of a fellow's record in successive roster exports, with the time it held.

    A version begins with a fellow's first record and wherever one of the versioned values differs from the
    export before, so a return to old values is a new version. Exports without the fellow end nothing. Of
    files with the same bytes the first counts, and of a fellow's records in one file the first.
    """
    exports = with_header(files).where(F.lower("file_name").endswith(".csv") & (kind_of(F.col("header_fields")) == ROSTER))
    exports = exports.select("file_id", "file_name", "arrived_at", F.md5("content").alias("content_md5"))
    first = first_per_group(exports, ["content_md5"], [F.col("arrived_at"), F.col("file_id")]).select("file_id", "arrived_at")
    chosen = files.join(first.select("file_id"), "file_id", "left_semi")
    fields = F.col("fields")
    records = parse_landed_records(chosen).where(F.col("well_formed") & valid_fellow_id(fields["fellow_id"]))
    records = records.select("file_id", "line_no", fields["fellow_id"].alias("fellow_id"), *[fields[c].alias(c) for c in versioned])
    records = first_per_group(records, ["file_id", "fellow_id"], [F.col("line_no")]).join(first, "file_id")

    # A fellow has at most one record in each export, so a window over one fellow stays small.
    order = Window.partitionBy("fellow_id").orderBy("arrived_at", "file_id")
    values = F.struct(*versioned)
    changed = ~F.lag(values).over(order).eqNullSafe(values)
    numbered = records.withColumn("_new", changed.cast("int")).withColumn("version", F.sum("_new").over(order).cast("int"))
    versions = numbered.groupBy("fellow_id", "version").agg(
        F.min(F.struct("arrived_at", "file_id")).alias("_first"), F.count(F.lit(1)).alias("records"), *[F.first(c).alias(c) for c in versioned]
    )
    valid_from = F.col("_first.arrived_at")
    return versions.select(
        "fellow_id",
        "version",
        F.col("_first.file_id").alias("file_id"),
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(Window.partitionBy("fellow_id").orderBy("version")).alias("valid_to"),
        "records",
        *versioned,
    )


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each fellow and column in which two versions of the clean roster differ, with both values as text.

    Exchanging the versions only exchanges `old_value` and `new_value`. A fellow whom one version lacks differs
    in every column in which the other has a value.
    """
    compared = [c for c in ROSTER_OUTPUT if c not in ("fellow_id", "ingest_seq")]
    sides = [df.select("fellow_id", F.struct(*[F.col(c).cast("string").alias(c) for c in compared]).alias(name)) for df, name in ((old, "old"), (new, "new"))]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in compared]
    differing = F.filter(F.array(*pairs), lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return sides[0].join(sides[1], "fellow_id", "full").select("fellow_id", F.inline(differing))
