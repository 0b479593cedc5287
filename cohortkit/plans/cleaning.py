"""Cleaners for the four programme tables, with their quarantines and run logs.

The roster cleaner runs these steps, each on the rows the earlier ones kept:

1. reject rows whose fellow id is missing or malformed;
2. drop rows that repeat an earlier row exactly (all columns but ingest_seq);
3. keep one row per fellow id: the first loaded (``clean_roster``) or the
   earliest enrolment (``clean_roster_earliest``);
4. normalise state, parse the enrolment date, standardise the phone number.

Steps 2 and 3 never need two shuffles: the first loaded row of a fellow is
always the first loaded row of its exact-duplicate group, so one
aggregation by fellow id gives the survivors.  The counts for the run log
come from one aggregation over distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import (
    FELLOW_ID_PATTERN,
    ISO_DATE,
    normalise_state,
    parse_date,
    standardise_phone,
    valid_fellow_id,
)
from cohortkit.operators.dedup import drop_exact_duplicates, earliest_per_key, first_per_group

# Columns the roster cleaner requires; first_name, last_name and phone_number are optional.
ROSTER_REQUIRED = (
    "fellow_id",
    "state",
    "alc_code",
    "cohort_number",
    "track",
    "enrollment_date",
    "completion_status",
    "certification_status",
)
ROSTER_OUTPUT = (
    "ingest_seq",
    "fellow_id",
    "first_name",
    "last_name",
    "state",
    "alc_code",
    "cohort_number",
    "track",
    "enrollment_date",
    "completion_status",
    "certification_status",
    "phone_number",
)
SURVEY_COMPARED = ("fellow_id", "week", "response_timestamp", "survey_score", "phone_number", "email")

MALFORMED_ID = "malformed_fellow_id"
EXACT_DUPLICATE = "exact_duplicate_row"
DUPLICATE_ID = "duplicate_fellow_id"


class MissingColumnsError(ValueError):
    """The input lacks columns the cleaner requires."""


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every required column it lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def _with_optional(roster: DataFrame) -> DataFrame:
    for c in ("first_name", "last_name", "phone_number"):
        if c not in roster.columns:
            roster = roster.withColumn(c, F.lit(None).cast("string"))
    return roster


def normalise_roster_columns(
    rows: DataFrame, date_formats: Sequence[str] = (ISO_DATE,), within: Sequence[str] = ()
) -> DataFrame:
    """Step 4: normalised state, parsed enrolment date and standardised phone, other columns unchanged."""
    return rows.select(
        *within,
        *[
            normalise_state("state").alias(c)
            if c == "state"
            else parse_date("enrollment_date", date_formats).alias(c)
            if c == "enrollment_date"
            else standardise_phone("phone_number").alias(c)
            if c == "phone_number"
            else F.col(c)
            for c in ROSTER_OUTPUT
        ]
    )


def _valid_rows(roster: DataFrame, id_pattern: str, within: Sequence[str] = ()) -> DataFrame:
    roster = _with_optional(require_columns(roster, ROSTER_REQUIRED))
    return roster.select(*within, *ROSTER_OUTPUT).where(valid_fellow_id("fellow_id", id_pattern))


def clean_roster(
    roster: DataFrame, id_pattern: str = FELLOW_ID_PATTERN, within: Sequence[str] = ()
) -> DataFrame:
    """The cleaned roster, keeping each fellow's first loaded row.

    ``within`` names columns (such as a run id) that split the input into
    independent rosters, each cleaned on its own.
    """
    valid = _valid_rows(roster, id_pattern, within)
    first = first_per_group(valid, [*within, "fellow_id"], [F.col("ingest_seq")])
    return normalise_roster_columns(first, within=within)


def clean_roster_rows(roster: DataFrame, id_pattern: str = FELLOW_ID_PATTERN) -> DataFrame:
    """Every roster row with a valid id, columns normalised, no deduplication."""
    return normalise_roster_columns(_valid_rows(roster, id_pattern))


def clean_roster_earliest(
    roster: DataFrame, id_pattern: str = FELLOW_ID_PATTERN, carried: Sequence[str] = ()
) -> DataFrame:
    """The cleaned roster, keeping each fellow's earliest enrolment (null first), then first loaded.

    ``carried`` names more columns of the kept rows to return first.
    """
    valid = _valid_rows(roster, id_pattern, carried).withColumn("_d", parse_date("enrollment_date"))
    earliest = earliest_per_key(valid, "fellow_id", F.col("_d"), keep=[*carried, *ROSTER_OUTPUT])
    return normalise_roster_columns(earliest, within=carried)


def roster_quarantine(roster: DataFrame, id_pattern: str = FELLOW_ID_PATTERN, keep: str = "first") -> DataFrame:
    """Every row the roster cleaner removes, with its reason and the row kept in its place.

    ``keep`` is ``first`` or ``earliest``, as for the cleaner whose rows these are.
    """
    roster = _with_optional(require_columns(roster, ROSTER_REQUIRED)).select(*ROSTER_OUTPUT)
    valid_flag = valid_fellow_id("fellow_id", id_pattern)
    malformed = roster.where(~valid_flag).select(
        "ingest_seq",
        "fellow_id",
        F.lit(MALFORMED_ID).alias("reason"),
        F.lit(None).cast("long").alias("kept_ingest_seq"),
    )
    valid = roster.where(valid_flag)
    compared = [c for c in ROSTER_OUTPUT if c != "ingest_seq"]
    groups = valid.groupBy(*compared).agg(F.min("ingest_seq").alias("_group_first"))
    if keep == "first":
        fellows = valid.groupBy("fellow_id").agg(F.min("ingest_seq").alias("_fellow_first"))
    else:
        dated = valid.withColumn("_d", parse_date("enrollment_date"))
        earliest = earliest_per_key(dated, "fellow_id", F.col("_d"), keep=list(ROSTER_OUTPUT))
        fellows = earliest.select("fellow_id", F.col("ingest_seq").alias("_fellow_first"))
    v, g = valid.alias("v"), groups.alias("g")
    joined = v.join(g, [F.col(f"v.{c}").eqNullSafe(F.col(f"g.{c}")) for c in compared], "inner").select(
        F.col("v.ingest_seq").alias("ingest_seq"),
        F.col("v.fellow_id").alias("fellow_id"),
        F.col("g._group_first").alias("_group_first"),
    )
    joined = joined.join(fellows, "fellow_id")
    seq = F.col("ingest_seq")
    duplicates = joined.where(seq != F.col("_fellow_first")).select(
        "ingest_seq",
        "fellow_id",
        F.when(seq != F.col("_group_first"), F.lit(EXACT_DUPLICATE))
        .otherwise(F.lit(DUPLICATE_ID))
        .alias("reason"),
        F.when(seq != F.col("_group_first"), F.col("_group_first"))
        .otherwise(F.col("_fellow_first"))
        .alias("kept_ingest_seq"),
    )
    return malformed.unionByName(duplicates)


def roster_run_log(roster: DataFrame, id_pattern: str = FELLOW_ID_PATTERN, sample: int = 5, keep: str = "first") -> DataFrame:
    """One row with the cleaner's counts: rows in and out and the rows behind each issue.

    Valid rows are grouped once into distinct rows and once by fellow; each
    fellow's kept row is the smallest of its distinct rows, by load position
    or, with ``keep="earliest"``, by enrolment date first (null before all),
    so every count of the clean output comes from that per-fellow table.
    """
    roster = _with_optional(require_columns(roster, ROSTER_REQUIRED)).select(*ROSTER_OUTPUT)
    valid_flag = valid_fellow_id("fellow_id", id_pattern)
    compared = [c for c in ROSTER_OUTPUT if c != "ingest_seq"]
    distinct_rows = roster.where(valid_flag).groupBy(*compared).agg(
        F.min("ingest_seq").alias("_first"), F.count(F.lit(1)).alias("_copies")
    )
    kept_fields = ["state", "alc_code", "enrollment_date", "phone_number"]
    order = [parse_date("enrollment_date").alias("_d"), F.col("_first")] if keep == "earliest" else [F.col("_first")]
    per_fellow = distinct_rows.groupBy("fellow_id").agg(
        F.sum("_copies").alias("_valid_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min(F.struct(*order, *kept_fields)).alias("_kept"),
    )
    kept = {c: F.col(f"_kept.{c}") for c in kept_fields}
    stats = per_fellow.agg(
        F.coalesce(F.sum("_valid_rows"), F.lit(0)).cast("long").alias("valid"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("long").alias("distinct"),
        F.count(F.lit(1)).alias("out"),
        F.count_distinct(kept["state"]).alias("before"),
        F.count_distinct(normalise_state(kept["state"])).alias("after"),
        F.count_if(kept["alc_code"].isNull()).alias("missing_alc"),
        F.count_if(parse_date(kept["enrollment_date"]).isNull()).alias("bad_dates"),
        F.count_if(standardise_phone(kept["phone_number"]) == "").alias("blank_phones"),
    )
    st = stats.select(F.struct("*")).scalar()
    first_rejected = (
        roster.where(~valid_flag)
        .select("ingest_seq")
        .orderBy("ingest_seq")
        .limit(sample)
        .agg(F.sort_array(F.collect_list("ingest_seq")))
        .scalar()
    )
    totals = roster.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(~valid_flag).alias("malformed_fellow_id")
    )
    return totals.select(
        "rows_in",
        st["out"].alias("rows_out"),
        (F.col("rows_in") - st["out"]).alias("rows_dropped"),
        "malformed_fellow_id",
        (st["valid"] - st["distinct"]).alias("exact_duplicate_rows"),
        (st["distinct"] - st["out"]).alias("duplicate_fellow_id"),
        st["before"].alias("states_before"),
        st["after"].alias("states_after"),
        st["missing_alc"].alias("missing_alc_code"),
        st["bad_dates"].alias("unparseable_enrollment_date"),
        st["blank_phones"].alias("unrecognisable_phone"),
        F.coalesce(first_rejected, F.array().cast("array<bigint>")).alias("first_rejected"),
        F.lit("SUCCESS").alias("status"),
    )


def _compared(df: DataFrame, carried: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c != "ingest_seq" and c not in carried]


def normalise_rows(rows: DataFrame) -> DataFrame:
    """Any table's rows with states, dates and phone numbers rewritten as its cleaner does."""
    rewrite = {"state": normalise_state, "enrollment_date": parse_date, "engagement_date": parse_date, "phone_number": standardise_phone}
    return rows.withColumns({c: f(c) for c, f in rewrite.items() if c in rows.columns})


def clean_weekly_log(log: DataFrame, first_week: int = 1, last_week: int = 12, carried: Sequence[str] = ()) -> DataFrame:
    """Weekly log without out-of-range weeks or exact repeats, with state normalised.

    ``carried`` names columns that take no part in the comparison.
    """
    in_range = log.where(F.col("week_number").between(first_week, last_week))
    return normalise_rows(drop_exact_duplicates(in_range, compare=_compared(log, carried)))


def weekly_log_run_log(log: DataFrame, first_week: int = 1, last_week: int = 12) -> DataFrame:
    """Counts behind the weekly log cleaner: rows in and out, out-of-range weeks, repeats, null centres."""
    in_range = F.col("week_number").between(first_week, last_week)
    clean = clean_weekly_log(log, first_week, last_week)
    totals = log.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.coalesce(in_range, F.lit(False))).alias("out_of_range_weeks"),
    )
    out = clean.agg(
        F.count(F.lit(1)).alias("_out"), F.count_if(F.col("alc_code").isNull()).alias("_null_centres")
    )
    rows_out = out.select("_out").scalar()
    return totals.select(
        "rows_in",
        rows_out.alias("rows_out"),
        "out_of_range_weeks",
        (F.col("rows_in") - F.col("out_of_range_weeks") - rows_out).alias("exact_duplicate_rows"),
        out.select("_null_centres").scalar().alias("missing_alc_code"),
        F.lit("SUCCESS").alias("status"),
    )


def clean_survey(survey: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Survey responses without exact resubmissions, with phone numbers standardised."""
    kept = drop_exact_duplicates(survey, compare=[*within, *SURVEY_COMPARED])
    return normalise_rows(kept)


def survey_run_log(survey: DataFrame) -> DataFrame:
    """Counts behind the survey cleaner: rows in and out, repeats removed, blank phones."""
    clean = clean_survey(survey)
    out = clean.agg(
        F.count(F.lit(1)).alias("_out"), F.count_if(F.col("phone_number") == "").alias("_blank")
    )
    rows_out = out.select("_out").scalar()
    return survey.agg(F.count(F.lit(1)).alias("rows_in")).select(
        "rows_in",
        rows_out.alias("rows_out"),
        (F.col("rows_in") - rows_out).alias("exact_duplicate_rows"),
        out.select("_blank").scalar().alias("unrecognisable_phone"),
        F.lit("SUCCESS").alias("status"),
    )


def clean_engagement(engagement: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Engagements without exact repeats, with state normalised and dates parsed.

    ``carried`` names columns that take no part in the comparison.
    """
    return normalise_rows(drop_exact_duplicates(engagement, compare=_compared(engagement, carried)))


def engagement_run_log(engagement: DataFrame) -> DataFrame:
    """Counts behind the engagement cleaner: repeats, unparseable dates and null centres."""
    clean = clean_engagement(engagement)
    out = clean.agg(
        F.count(F.lit(1)).alias("_out"),
        F.count_if(F.col("engagement_date").isNull()).alias("_bad_dates"),
        F.count_if(F.col("alc_code").isNull()).alias("_null_centres"),
    )
    rows_out = out.select("_out").scalar()
    return engagement.agg(F.count(F.lit(1)).alias("rows_in")).select(
        "rows_in",
        rows_out.alias("rows_out"),
        (F.col("rows_in") - rows_out).alias("exact_duplicate_rows"),
        out.select("_bad_dates").scalar().alias("unparseable_engagement_date"),
        out.select("_null_centres").scalar().alias("missing_alc_code"),
        F.lit("SUCCESS").alias("status"),
    )


@dataclass
class CleanRun:
    """The three outputs of a cleaning run: clean rows, removed rows with reasons, and the log."""

    clean: DataFrame
    quarantine: DataFrame | None
    log: DataFrame


def run_roster_cleaner(roster: DataFrame, keep: str = "first") -> CleanRun:
    """Clean the roster and return its clean rows, quarantine and run log.

    ``keep="first"`` keeps each fellow's first loaded row; ``keep="earliest"``
    keeps the earliest enrolment.
    """
    if keep not in ("first", "earliest"):
        raise ValueError("keep must be 'first' or 'earliest'")
    clean = clean_roster(roster) if keep == "first" else clean_roster_earliest(roster)
    return CleanRun(clean, roster_quarantine(roster, keep=keep), roster_run_log(roster, keep=keep))
