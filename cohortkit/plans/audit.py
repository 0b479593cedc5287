"""Row-level checks and table audits: ids, duplicates, states, dates, phones, centres, profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import (
    FELLOW_ID_PATTERN,
    normalise_state,
    parse_date,
    standard_centre_code,
    standardise_phone,
    valid_fellow_id,
)
from cohortkit.operators.dedup import drop_exact_duplicates as dedup_exact
from cohortkit.plans.roster import ENROLLED_ON, earliest_enrolment

UNKNOWN_CENTRE = "ALC-UNKNOWN"


def validate_fellow_ids(roster: DataFrame, pattern: str = FELLOW_ID_PATTERN) -> DataFrame:
    """Each roster row's id with a flag: non-null and in the id format."""
    return roster.select("ingest_seq", "fellow_id", valid_fellow_id("fellow_id", pattern).alias("valid"))


def roster_exact_duplicates(roster: DataFrame) -> DataFrame:
    """Roster rows collapsed when equal in every column but ingest_seq, first loaded kept, with copies."""
    return dedup_exact(roster, copies_as="copies")


def keep_first_per_fellow(roster: DataFrame) -> DataFrame:
    """Per non-null fellow id: first loaded row, rows for the id and distinct rows among them."""
    compared = [c for c in roster.columns if c != "ingest_seq"]
    distinct_rows = (
        roster.where(F.col("fellow_id").isNotNull())
        .groupBy(*compared)
        .agg(F.min("ingest_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    return distinct_rows.groupBy("fellow_id").agg(
        F.min("_first").alias("ingest_seq"),
        F.sum("_n").cast("long").alias("rows_for_id"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def earliest_enrolment_per_fellow(roster: DataFrame) -> DataFrame:
    """Per fellow id (null ids one group): the kept row's ingest_seq, parsed date and the group size."""
    kept = earliest_enrolment(roster, keep=["ingest_seq", ENROLLED_ON], count_as="rows_for_id")
    return kept.select(
        "fellow_id", "ingest_seq", F.col(ENROLLED_ON).alias("enrollment_date"), "rows_for_id"
    )


def normalise_states(*tables: DataFrame) -> DataFrame:
    """Every raw state spelling across ``tables``, its normalised form and its row count.

    Rows are counted per raw spelling first, so normalisation runs once per
    distinct spelling, not once per row.
    """
    raw = None
    for t in tables:
        s = t.select(F.col("state").alias("raw_state"))
        raw = s if raw is None else raw.unionByName(s)
    counts = raw.where(F.col("raw_state").isNotNull()).groupBy("raw_state").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("raw_state", normalise_state("raw_state").alias("state"), "rows")


def coerce_enrollment_dates(roster: DataFrame) -> DataFrame:
    """Each roster row's enrolment text, its parsed date, and whether parsing failed."""
    d = parse_date("enrollment_date")
    return roster.select(
        "ingest_seq",
        F.col("enrollment_date").alias("enrollment_date_raw"),
        d.alias("enrollment_date"),
        d.isNull().alias("unparseable"),
    )


def standardise_phones(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Every roster and survey phone with its standardised form, tagged by source table."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "ingest_seq",
            F.col("phone_number").alias("phone_raw"),
            standardise_phone("phone_number").alias("phone"),
        )

    return one(roster, "fellows_cohort").unionByName(one(survey, "reflection_survey"))


def audit_missing_centres(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, null centre codes, non-standard codes and distinct centres."""
    out = None
    for name, df in tables.items():
        c = F.col("alc_code")
        one = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("missing_alc_code"),
            F.count_if(c.isNotNull() & ~standard_centre_code("alc_code")).alias("nonstandard_alc_code"),
            F.count_distinct(c).alias("centres"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def tag_missing_centres(roster: DataFrame, tag: str = UNKNOWN_CENTRE) -> DataFrame:
    """Roster centre codes with nulls replaced by ``tag``, and which rows were tagged."""
    return roster.select(
        "ingest_seq",
        F.coalesce(F.col("alc_code"), F.lit(tag)).alias("alc_code"),
        F.col("alc_code").isNull().alias("tagged"),
    )


def row_digest(df: DataFrame):
    """Per-row digest: MD5 of the row's text (columns joined by U+001F, null as \\N), first 15 hex digits."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns]
    text = F.concat_ws("\u001f", *fields)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")


def table_fingerprint(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and order-independent digest (sum of row digests) of each table."""
    out = None
    for name, df in tables.items():
        one = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(row_digest(df)), F.lit(0).cast("decimal(38,0)"))
            .cast("decimal(38,0)")
            .alias("digest"),
        ).select(F.lit(name).alias("table_name"), "row_count", "digest")
        out = one if out is None else out.unionByName(one)
    return out


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values, empty strings and text lengths.

    Each table is unpivoted to (column, value) pairs and counted per distinct
    value first; the per-column figures then come from that much smaller
    table.  Values are compared as text, which is exact for strings, integers
    and timestamps.
    """
    out = None
    for name, df in tables.items():
        text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        pairs = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(i).alias("position"),
                            F.lit(c in text_cols).alias("is_text"),
                            F.col(c).cast("string").alias("value"),
                        )
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("p")
        ).select("p.*")
        per_value = pairs.groupBy("column_name", "position", "is_text", "value").agg(
            F.count(F.lit(1)).alias("_n")
        )
        v, n, is_text = F.col("value"), F.col("_n"), F.col("is_text")
        length = F.when(is_text & v.isNotNull(), F.length(v))
        one = per_value.groupBy("column_name", "position").agg(
            F.sum(n).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("long").alias("nulls"),
            F.count(v).alias("distinct_values"),
            F.coalesce(F.sum(F.when(is_text & (v == ""), n)), F.lit(0)).cast("long").alias("empty_strings"),
            F.min(length).cast("int").alias("min_length"),
            F.max(length).cast("int").alias("max_length"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out.drop("position")
