"""One scorecard per centre, combining every table's view of it.

Each source is first reduced to one row per centre (enrolment outcomes,
zone, attendance, engagement), so the final joins are between small
centre-level tables and never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import rate_pct
from cohortkit.plans.centres import centre_zones, valid_log
from cohortkit.plans.employers import distinct_engagements
from cohortkit.plans.fellows import survey_respondents
from cohortkit.plans.roster import kept_roster


def centre_scorecard(
    roster: DataFrame, log: DataFrame, survey: DataFrame, engagement: DataFrame
) -> DataFrame:
    kept = kept_roster(roster, keep=["alc_code", "completion_status", "certification_status"]).where(
        F.col("alc_code").isNotNull()
    )
    answered = survey_respondents(survey).withColumn("_answered", F.lit(True))
    outcomes = (
        kept.join(answered, "fellow_id", "left")
        .groupBy("alc_code")
        .agg(
            F.count(F.lit(1)).alias("enrolled"),
            F.count_if(F.col("completion_status") == "complete").alias("completed"),
            F.count_if(F.col("certification_status") == "certified").alias("certified"),
            F.count_if(F.col("_answered")).alias("respondents"),
        )
    )
    attendance = valid_log(log).groupBy("alc_code").agg(
        F.count_distinct("week_number").alias("weeks_reported"),
        F.sum("fellows_present").cast("long").alias("_present"),
    )
    engaged = (
        distinct_engagements(engagement)
        .where(F.col("alc_code").isNotNull())
        .groupBy("alc_code")
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.sum("fellows_referred").cast("long").alias("_referred"),
        )
    )
    return (
        outcomes.join(centre_zones(log), "alc_code", "left")
        .join(attendance, "alc_code", "left")
        .join(engaged, "alc_code", "left")
        .select(
            "alc_code",
            "geopolitical_zone",
            "enrolled",
            "completed",
            "certified",
            rate_pct("completed", "enrolled").alias("completion_rate_pct"),
            rate_pct("certified", "enrolled").alias("certification_rate_pct"),
            F.coalesce("weeks_reported", F.lit(0)).alias("weeks_reported"),
            F.coalesce("_present", F.lit(0)).cast("long").alias("fellows_present"),
            "respondents",
            F.coalesce("engagements", F.lit(0)).alias("engagements"),
            F.coalesce("_referred", F.lit(0)).cast("long").alias("fellows_referred"),
        )
    )
