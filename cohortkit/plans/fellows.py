"""Fellow- and survey-level analyses: response summaries, orphans, funnels and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import (
    email_key,
    rate_pct,
    round2,
    standardise_phone,
    week_end,
    valid_fellow_id,
)
from cohortkit.plans.centres import centre_zones, latest_week, valid_log
from cohortkit.plans.programme import first_response_per_week
from cohortkit.plans.roster import kept_roster, rostered_ids, valid_rostered_ids

SURVEY_ANSWER_COLUMNS = (
    "fellow_id",
    "week",
    "response_timestamp",
    "survey_score",
    "phone_number",
    "email",
)


def survey_respondents(survey: DataFrame) -> DataFrame:
    """Distinct non-null survey fellow ids (partially aggregated, so a busy shared id stays cheap)."""
    return survey.where(F.col("fellow_id").isNotNull()).select("fellow_id").distinct()


def fellow_survey_summary(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Per rostered fellow: distinct responses, weeks answered, last week, first response, mean score."""
    distinct_rows = (
        survey.where(F.col("fellow_id").isNotNull()).select(*SURVEY_ANSWER_COLUMNS).distinct()
    )
    per = distinct_rows.groupBy("fellow_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("week").alias("weeks_answered"),
        F.max("week").alias("last_week"),
        F.min("response_timestamp").alias("first_response_at"),
        F.avg("survey_score").alias("avg_score"),
    )
    return rostered_ids(roster).join(per, "fellow_id", "left").select(
        "fellow_id",
        F.coalesce("responses", F.lit(0)).alias("responses"),
        F.coalesce("weeks_answered", F.lit(0)).alias("weeks_answered"),
        "last_week",
        "first_response_at",
        "avg_score",
    )


def never_responded(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Rostered fellow ids that appear in no survey row (null survey ids never hide a fellow)."""
    return rostered_ids(roster).join(survey_respondents(survey), "fellow_id", "left_anti")


def survey_orphans(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Survey ids that are not on the roster, with their response counts and arrival span."""
    per = (
        survey.where(F.col("fellow_id").isNotNull())
        .groupBy("fellow_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_distinct("week").alias("weeks"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return per.join(rostered_ids(roster), "fellow_id", "left_anti")


def cohort_funnel(roster: DataFrame, survey: DataFrame, end_weeks=(11, 12)) -> DataFrame:
    """Per cohort: enrolled, ever surveyed, still answering in the final weeks, completed, certified."""
    kept = kept_roster(roster, keep=["cohort_number", "completion_status", "certification_status"])
    activity = (
        survey.where(F.col("fellow_id").isNotNull())
        .groupBy("fellow_id")
        .agg(F.max(F.col("week").isin(*end_weeks)).alias("_active"))
        .withColumn("_surveyed", F.lit(True))
    )
    return (
        kept.join(activity, "fellow_id", "left")
        .groupBy("cohort_number")
        .agg(
            F.count(F.lit(1)).alias("enrolled"),
            F.count_if(F.col("_surveyed")).alias("surveyed"),
            F.count_if(F.col("_active")).alias("active_at_end"),
            F.count_if(F.col("completion_status") == "complete").alias("completed"),
            F.count_if(F.col("certification_status") == "certified").alias("certified"),
        )
        .withColumn("completion_rate_pct", rate_pct("completed", "enrolled"))
    )


def completion_by_zone(roster: DataFrame, log: DataFrame) -> DataFrame:
    """Completion and certification rates by the zone of each fellow's centre."""
    kept = kept_roster(roster, keep=["alc_code", "completion_status", "certification_status"])
    return (
        kept.join(centre_zones(log), "alc_code", "left")
        .groupBy("geopolitical_zone")
        .agg(
            F.count(F.lit(1)).alias("enrolled"),
            F.count_if(F.col("completion_status") == "complete").alias("completed"),
            F.count_if(F.col("certification_status") == "certified").alias("certified"),
            F.count_distinct("alc_code").alias("centres"),
        )
        .select(
            "geopolitical_zone",
            "enrolled",
            "completed",
            "certified",
            rate_pct("completed", "enrolled").alias("completion_rate_pct"),
            rate_pct("certified", "enrolled").alias("certification_rate_pct"),
            "centres",
        )
    )


def completion_by_track_cohort(roster: DataFrame) -> DataFrame:
    """Completion and certification rates for every (track, cohort)."""
    kept = kept_roster(roster, keep=["track", "cohort_number", "completion_status", "certification_status"])
    return (
        kept.groupBy("track", "cohort_number")
        .agg(
            F.count(F.lit(1)).alias("enrolled"),
            F.count_if(F.col("completion_status") == "complete").alias("completed"),
            F.count_if(F.col("certification_status") == "certified").alias("certified"),
        )
        .withColumn("completion_rate_pct", rate_pct("completed", "enrolled"))
        .withColumn("certification_rate_pct", rate_pct("certified", "enrolled"))
    )


def survey_response_rate_by_week(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Share of valid rostered ids answering in each week 1..latest, including silent weeks."""
    roster_ids = valid_rostered_ids(roster)
    m = latest_week(survey, "week")
    roster_size = roster_ids.agg(F.count(F.lit(1))).scalar()
    weeks = (
        survey.agg(F.max("week").alias("_m"))
        .where(F.col("_m") >= 1)
        .select(F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("week"))
    )
    respondents = (
        survey.where(F.col("fellow_id").isNotNull() & F.col("week").between(F.lit(1), m))
        .select("fellow_id", "week")
        .distinct()
        .join(roster_ids, "fellow_id", "left_semi")
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    responses = survey.where(F.col("week").isNotNull()).groupBy("week").agg(
        F.count(F.lit(1)).alias("responses")
    )
    return (
        weeks.join(respondents, "week", "left")
        .join(responses, "week", "left")
        .select(
            "week",
            F.coalesce("respondents", F.lit(0)).alias("respondents"),
            roster_size.alias("roster_size"),
            rate_pct(F.coalesce("respondents", F.lit(0)), roster_size).alias("response_rate_pct"),
            F.coalesce("responses", F.lit(0)).alias("responses"),
        )
    )


def scored_responses(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """First response per fellow and week with a week and a score, tagged with the fellow's track."""
    firsts = first_response_per_week(survey).where(
        F.col("week").isNotNull() & F.col("survey_score").isNotNull()
    )
    return firsts.join(kept_roster(roster, keep=["track"]), "fellow_id", "inner")


def score_trend_by_track(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Weekly mean score per track, one response per fellow and week."""
    return (
        scored_responses(roster, survey)
        .groupBy("track", "week")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            round2(F.avg("survey_score")).alias("avg_score"),
            F.min("survey_score").alias("min_score"),
            F.max("survey_score").alias("max_score"),
        )
    )


def score_distribution_by_week(survey: DataFrame) -> DataFrame:
    """Count and share of each score value within each week (all rows with a week and a score)."""
    per = (
        survey.where(F.col("week").isNotNull() & F.col("survey_score").isNotNull())
        .groupBy("week", "survey_score")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    week_total = F.sum("responses").over(Window.partitionBy("week"))
    return per.withColumn("share_pct", rate_pct("responses", week_total))


def late_survey_responses(survey: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per week: responses, how many landed more than ``late_after_days`` after the week ended, and the worst delay."""
    end = week_end(F.col("week"))
    delay_seconds = F.timestamp_diff("SECOND", end, F.col("received_at"))
    return (
        survey.where(F.col("week").isNotNull())
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("received_at") > end + F.expr(f"INTERVAL {late_after_days} DAYS")).alias("late"),
            F.max(F.floor(delay_seconds / 3600)).cast("long").alias("max_delay_hours"),
            F.max("received_at").alias("latest_received"),
        )
    )


def contact_candidates(survey: DataFrame) -> DataFrame:
    """Per fellow: the latest usable phone and e-mail as (timestamp, ingest_seq, value) structs."""
    phone = standardise_phone("phone_number")
    email = email_key("email")
    ts, seq = F.col("response_timestamp"), F.col("ingest_seq")
    rows = survey.where(F.col("fellow_id").isNotNull() & ts.isNotNull())
    return rows.groupBy("fellow_id").agg(
        F.max(F.when(phone != "", F.struct(ts.alias("ts"), seq.alias("seq"), phone.alias("v")))).alias("_phone"),
        F.max(F.when(email.isNotNull(), F.struct(ts.alias("ts"), seq.alias("seq"), email.alias("v")))).alias(
            "_email"
        ),
        F.max(ts).alias("last_response_at"),
    )


def contacts_view(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        "fellow_id",
        F.col("_phone.v").alias("phone"),
        F.col("_email.v").alias("email"),
        "last_response_at",
    )


def latest_contact_per_fellow(survey: DataFrame) -> DataFrame:
    """Each fellow's most recent usable phone and e-mail from the survey (latest time, then latest loaded)."""
    return contacts_view(contact_candidates(survey))


def attendance_survey_reconciliation(log: DataFrame, roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Per centre and week: reported attendance next to the centre's fellows who answered that week."""
    present = valid_log(log).groupBy("alc_code", "week_number").agg(
        F.sum("fellows_present").cast("long").alias("fellows_present")
    )
    members = kept_roster(roster, keep=["alc_code"]).where(F.col("alc_code").isNotNull())
    enrolled = members.groupBy("alc_code").agg(F.count(F.lit(1)).alias("enrolled"))
    answered = (
        survey.where(F.col("fellow_id").isNotNull() & F.col("week").isNotNull())
        .select("fellow_id", F.col("week").alias("week_number"))
        .distinct()
    )
    respondents = (
        answered.join(members, "fellow_id")
        .groupBy("alc_code", "week_number")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    return (
        present.join(enrolled, "alc_code", "left")
        .join(respondents, ["alc_code", "week_number"], "left")
        .select(
            "alc_code",
            "week_number",
            "fellows_present",
            F.coalesce("enrolled", F.lit(0)).alias("enrolled"),
            F.coalesce("respondents", F.lit(0)).alias("respondents"),
            (F.col("fellows_present") - F.coalesce("respondents", F.lit(0))).alias("gap"),
        )
    )


QUARTILES = (0.25, 0.5, 0.75, 0.9)


def approx_score_quantiles_by_track(
    roster: DataFrame, survey: DataFrame, quantiles=QUARTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate score quantiles per track (rank error at most 1 / ``accuracy`` of the group).

    ``percentile_approx`` keeps a mergeable sketch per group, so a track with
    most of the scores is summarised in pieces before the shuffle.
    """
    per = scored_responses(roster, survey).groupBy("track").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("survey_score", list(quantiles), accuracy).alias("_q"),
    )
    return per.select(
        "track",
        "n",
        *[F.col("_q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)],
    )


def approx_distinct_respondents_by_week(
    survey: DataFrame, relative_sd: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """Estimated distinct respondents per week, exact for small weeks.

    A HyperLogLog++ sketch estimates every week (relative standard deviation
    ``relative_sd``).  Weeks whose estimate is within twice ``exact_below`` are
    recounted exactly; there are at most as many of them as there are weeks,
    so the list of weeks to recount is small by construction.
    """
    rows = survey.where(F.col("week").isNotNull())
    estimate = rows.groupBy("week").agg(
        F.approx_count_distinct("fellow_id", relative_sd).alias("estimate")
    )
    small = estimate.where(F.col("estimate") < 2 * exact_below).select("week")
    exact = (
        rows.join(F.broadcast(small), "week", "left_semi")
        .groupBy("week")
        .agg(F.count_distinct("fellow_id").alias("exact"))
    )
    return estimate.join(exact, "week", "left").select(
        "week", F.coalesce("exact", "estimate").alias("respondents")
    )


def centre_respondent_trend(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Per centre and week: its fellows who answered, their share, and the change from the week before.

    A falling count flags a centre whose fellows are disengaging before it
    shows in completion figures.  Every centre has a row for each week up to
    the latest one answered, so a centre that falls silent shows zero.
    """
    members = kept_roster(roster, keep=["alc_code"]).where(F.col("alc_code").isNotNull())
    enrolled = members.groupBy("alc_code").agg(F.count(F.lit(1)).alias("enrolled"))
    answered = (
        survey.where(F.col("fellow_id").isNotNull() & F.col("week").isNotNull())
        .select("fellow_id", "week")
        .distinct()
        .join(members, "fellow_id")
        .groupBy("alc_code", "week")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    latest = survey.agg(F.max("week")).scalar()
    weeks = enrolled.withColumn("week", F.explode(F.when(latest >= 1, F.sequence(F.lit(1), latest))))
    w = Window.partitionBy("alc_code").orderBy("week")
    return (
        weeks.join(answered, ["alc_code", "week"], "left")
        .withColumn("respondents", F.coalesce("respondents", F.lit(0)))
        .withColumn("prev_respondents", F.lag("respondents").over(w))
        .select(
            "alc_code",
            "week",
            "enrolled",
            "respondents",
            rate_pct("respondents", "enrolled").alias("response_rate_pct"),
            "prev_respondents",
            (F.col("respondents") - F.col("prev_respondents")).alias("change"),
        )
    )


def track_completion_trend(roster: DataFrame) -> DataFrame:
    """Completion rate per track and cohort, with the change in points from the track's previous cohort."""
    rates = completion_by_track_cohort(roster).select(
        "track", "cohort_number", "enrolled", "completed", "completion_rate_pct"
    )
    w = Window.partitionBy("track").orderBy("cohort_number")
    prev = F.lag("completion_rate_pct").over(w)
    return (
        rates.where(F.col("cohort_number").isNotNull())
        .withColumn("prev_completion_rate_pct", prev)
        .withColumn(
            "change_pct_points", round2(F.col("completion_rate_pct") - F.col("prev_completion_rate_pct"))
        )
    )


def survey_contact_changes(survey: DataFrame) -> DataFrame:
    """Fellows whose standardised phone or e-mail differs between their survey responses."""
    phone = standardise_phone("phone_number")
    email = email_key("email")
    per = (
        survey.where(F.col("fellow_id").isNotNull())
        .select("fellow_id", F.when(phone != "", phone).alias("_phone"), email.alias("_email"))
        .groupBy("fellow_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_distinct("_phone").alias("phones"),
            F.count_distinct("_email").alias("emails"),
        )
    )
    return per.where((F.col("phones") > 1) | (F.col("emails") > 1)).select(
        "fellow_id", "responses", "phones", "emails"
    )


def survey_retention(roster: DataFrame, survey: DataFrame, last_week: int = 12) -> DataFrame:
    """Of the fellows who first answered in a week, how many answered in each later week and how many then or later.

    A fellow's weeks are the bits of one number, so each fellow is a single row before ids are compared with the
    roster, and the triangle is counted over at most two to the power of ``last_week`` different numbers. Weeks
    in which nobody answered have a row too.
    """
    in_range = F.col("week").between(1, last_week)
    bits = survey.where(in_range & valid_fellow_id("fellow_id")).groupBy("fellow_id").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("week") - 1)).alias("weeks")
    )
    patterns = bits.join(roster.select("fellow_id").distinct(), "fellow_id", "left_semi").groupBy("weeks").agg(F.count(F.lit(1)).alias("n"))
    latest = survey.where(in_range).agg(F.max("week")).scalar()
    from_week = F.call_function("shiftright", F.col("weeks"), F.col("week") - 1)  # bit 0 is the week itself
    first_week = F.log2(F.col("weeks").bitwiseAND(-F.col("weeks"))).cast("int") + 1
    triangle = (
        patterns.withColumn("first_week", first_week)
        .withColumn("week", F.explode(F.sequence("first_week", latest)))
        .groupBy("first_week", "week")
        .agg(
            F.sum("n").alias("fellows"),
            F.sum(F.when(from_week.bitwiseAND(F.lit(1)) == 1, F.col("n")).otherwise(0)).alias("answered"),
            F.sum(F.when(from_week > 0, F.col("n")).otherwise(0)).alias("still_active"),
        )
    )
    return triangle.withColumn("retention_pct", rate_pct("still_active", "fellows"))
