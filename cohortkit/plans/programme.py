"""The programme analyses: completion, absence, attendance, certification and risk.

Each function takes the raw tables as DataFrames and returns a DataFrame; no
table data reaches the Python driver.  Thresholds are parameters whose
defaults are the programme's current values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import rate_pct, round2, state_group_key
from cohortkit.operators.dedup import first_per_group
from cohortkit.operators.ranking import rank_desc, rank_desc_bounded
from cohortkit.plans.centres import centre_zones, latest_week
from cohortkit.plans.roster import ENROLLED_ON, earliest_enrolment, kept_roster

LATEST_COHORT = 4
PROGRAMME_END = "2024-04-28"
AT_RISK = "AT-RISK"


def lowest_completion(
    roster: DataFrame,
    log: DataFrame,
    cohort: int = LATEST_COHORT,
    min_fellows: int = 3,
    k: int = 10,
) -> DataFrame:
    """The ``k`` centres with the lowest completion rate in ``cohort``, with their zone.

    Fellows are deduplicated before the cohort filter, so a fellow first
    enrolled in an earlier cohort is not counted again.  Ties are broken by
    centre code.
    """
    kept = earliest_enrolment(roster, keep=["alc_code", "cohort_number", "completion_status"])
    per_centre = (
        kept.where((F.col("cohort_number") == cohort) & F.col("alc_code").isNotNull())
        .groupBy("alc_code")
        .agg(
            F.count(F.lit(1)).alias("total_enrolled"),
            F.count_if(F.col("completion_status") == "complete").alias("total_completed"),
        )
        .where(F.col("total_enrolled") >= min_fellows)
        .withColumn("completion_rate_pct", rate_pct("total_completed", "total_enrolled"))
    )
    return (
        per_centre.join(centre_zones(log), "alc_code", "left")
        .orderBy(F.col("completion_rate_pct").asc(), F.col("alc_code").asc())
        .limit(k)
        .select(
            "alc_code", "geopolitical_zone", "total_enrolled", "total_completed", "completion_rate_pct"
        )
    )


def survey_last_week(survey: DataFrame) -> DataFrame:
    """Per non-null survey fellow id: the largest non-null week (null if every week is null)."""
    return (
        survey.where(F.col("fellow_id").isNotNull())
        .groupBy("fellow_id")
        .agg(F.max("week").alias("last_week"))
    )


def _no_null_ids(survey: DataFrame, where=None):
    """Scalar: true when no survey row (optionally only those matching ``where``) has a null id."""
    rows = survey if where is None else survey.where(where)
    return rows.agg(F.count_if(F.col("fellow_id").isNull()) == 0).scalar()


def absent_members(
    roster: DataFrame, survey: DataFrame, min_gap: int = 3, null_aware: bool = False
) -> DataFrame:
    """Fellows silent for the last ``min_gap`` or more weeks, or who never responded.

    Only the trailing gap to the survey's latest week counts.  A fellow whose
    responses all lack a week is in neither group.  Survey rows without an id
    are ignored; ``null_aware=True`` instead follows SQL ``NOT IN``, where a
    single null id empties the never-responded group.
    """
    kept = kept_roster(roster, keep=["alc_code", "track"])
    m = latest_week(survey, "week")
    last = survey_last_week(survey).withColumn("_responded", F.lit(True))
    joined = kept.join(last, "fellow_id", "left")
    responded = F.coalesce(F.col("_responded"), F.lit(False))
    never = ~responded
    if null_aware:
        never = never & _no_null_ids(survey)
    gap = m - F.col("last_week")
    return joined.where(
        never | (F.col("last_week").isNotNull() & (gap >= min_gap))
    ).select(
        "fellow_id",
        "alc_code",
        "track",
        F.col("last_week").cast("int").alias("last_recorded_week"),
        F.when(responded, gap).otherwise(m).cast("int").alias("weeks_absent"),
    )


def absence_changes(before: DataFrame, after: DataFrame, roster: DataFrame) -> DataFrame:
    """Who became absent, came back or stays absent between two results of ``absent_members``.

    Only fellows of ``roster``, which has one row for each, count. ``weeks_before`` and ``weeks_after`` are null
    on the side on which a fellow is not absent.
    """
    sides = [df.select("fellow_id", F.col("weeks_absent").alias(name)) for df, name in ((before, "weeks_before"), (after, "weeks_after"))]
    absent = sides[0].join(sides[1], "fellow_id", "full")
    change = F.when(F.col("weeks_before").isNull(), "new").when(F.col("weeks_after").isNull(), "returned").otherwise("still")
    return absent.join(roster, "fellow_id").select("fellow_id", "alc_code", "track", "weeks_before", "weeks_after", change.alias("change"))


def certification_ranking(roster: DataFrame, min_fellows: int = 2) -> DataFrame:
    """Certification rate per (state, track), ranked within the state and overall.

    State is grouped without outer spaces and upper-cased.  Ranks use the
    rounded rate; ties share a rank.
    """
    kept = earliest_enrolment(roster, keep=["state", "track", "certification_status"])
    groups = (
        kept.groupBy(state_group_key("state").alias("state"), F.col("track"))
        .agg(
            F.count(F.lit(1)).alias("total_enrolled"),
            F.count_if(F.col("certification_status") == "certified").alias("total_certified"),
        )
        .where(F.col("total_enrolled") >= min_fellows)
        .withColumn("certification_rate_pct", rate_pct("total_certified", "total_enrolled"))
    )
    ranked = rank_desc(groups, "certification_rate_pct", "rank_within_state", partition=["state"])
    ranked = rank_desc_bounded(ranked, "certification_rate_pct", "overall_rank")
    return ranked.select(
        "state",
        "track",
        "total_enrolled",
        "total_certified",
        "certification_rate_pct",
        "rank_within_state",
        "overall_rank",
    )


def first_response_per_week(survey: DataFrame) -> DataFrame:
    """One response per (fellow, week): the earliest timestamp (null first), then first loaded.

    Rows with a null id are ignored; a null week is a group of its own.
    """
    ts = F.col("response_timestamp")
    firsts = first_per_group(
        survey.where(F.col("fellow_id").isNotNull()),
        ["fellow_id", "week"],
        [ts.isNotNull(), ts, F.col("ingest_seq")],
        keep=["ingest_seq", "response_timestamp", "survey_score"],
        count_as="responses",
    )
    return firsts.select(
        "fellow_id", "week", "ingest_seq", "response_timestamp", "survey_score", "responses"
    )


def at_risk_members(
    roster: DataFrame,
    survey: DataFrame,
    recent_from_week: int = 11,
    programme_end: str = PROGRAMME_END,
    min_days_enrolled: int = 70,
    null_aware: bool = False,
) -> DataFrame:
    """Incomplete fellows enrolled long before the end who sent nothing in the recent weeks.

    ``null_aware=True`` follows SQL ``NOT IN``: a recent response without an
    id leaves no fellow provably silent, so the result is empty.
    """
    cutoff = dt.date.fromisoformat(programme_end) - dt.timedelta(days=min_days_enrolled)
    kept = kept_roster(
        roster,
        keep=["alc_code", "state", "track", "cohort_number", "completion_status", ENROLLED_ON],
    )
    per_fellow = (
        first_response_per_week(survey)
        .groupBy("fellow_id")
        .agg(
            F.max("week").alias("last_survey_week"),
            round2(F.avg("survey_score")).alias("avg_survey_score"),
            F.max(F.col("week") >= recent_from_week).alias("_recent"),
        )
    )
    candidates = kept.where(
        (F.col("completion_status") == "incomplete") & (F.col(ENROLLED_ON) < F.lit(cutoff))
    )
    if null_aware:
        candidates = candidates.where(_no_null_ids(survey, F.col("week") >= recent_from_week))
    return (
        candidates.join(per_fellow, "fellow_id", "left")
        .where(~F.coalesce(F.col("_recent"), F.lit(False)))
        .select(
            "fellow_id",
            "alc_code",
            "state",
            "track",
            "cohort_number",
            F.col(ENROLLED_ON).alias("enrollment_date"),
            F.col("last_survey_week").cast("int"),
            "avg_survey_score",
            F.lit(AT_RISK).alias("risk_flag"),
        )
    )


def absence_streaks(roster: DataFrame, survey: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Every run of ``min_weeks`` or more consecutive weeks without a response, per rostered fellow.

    Weeks run from 1 to the survey's latest week.  Each fellow's distinct
    response weeks are framed by the sentinels 0 and latest + 1; a gap between
    neighbours is a streak.  A fellow has at most latest + 2 such rows, so the
    per-fellow window stays small however many responses a fellow sends.
    """
    m = latest_week(survey, "week")
    fellows = roster.where(F.col("fellow_id").isNotNull()).select("fellow_id").distinct()
    answered = (
        survey.where(F.col("fellow_id").isNotNull() & F.col("week").between(F.lit(1), m))
        .select("fellow_id", "week")
        .distinct()
        .join(fellows, "fellow_id", "left_semi")
    )
    framed = (
        answered.unionByName(fellows.select("fellow_id", F.lit(0).alias("week")))
        .unionByName(fellows.select("fellow_id", (m + 1).cast("int").alias("week")))
        .where(F.col("week").isNotNull())
    )
    w = Window.partitionBy("fellow_id").orderBy("week")
    gaps = framed.select(
        "fellow_id",
        (F.lag("week").over(w) + 1).alias("first_missed_week"),
        (F.col("week") - 1).alias("last_missed_week"),
        (F.col("week") <= m).alias("returned"),
    )
    return gaps.where(
        F.col("last_missed_week") - F.col("first_missed_week") + 1 >= min_weeks
    ).select(
        "fellow_id",
        F.col("first_missed_week").cast("int"),
        F.col("last_missed_week").cast("int"),
        (F.col("last_missed_week") - F.col("first_missed_week") + 1).cast("int").alias("weeks_missed"),
        "returned",
    )
