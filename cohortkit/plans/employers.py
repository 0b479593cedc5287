"""Employer engagement analyses.

All of them start from the engagement table with exact duplicate rows
removed.  An employer is identified by its name without outer white space,
upper-cased, so spelling variants of case and padding never split one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import employer_key, parse_date
from cohortkit.operators.dedup import drop_exact_duplicates
from cohortkit.operators.ranking import top_k_per_group


def distinct_engagements(engagement: DataFrame) -> DataFrame:
    """Engagement rows without exact repeats (all columns but ingest_seq equal; first loaded kept)."""
    return drop_exact_duplicates(engagement)


def _referred():
    return F.coalesce(F.sum("fellows_referred"), F.lit(0)).cast("long")


def employer_referrals_by_zone_sector(engagement: DataFrame) -> DataFrame:
    """Engagements, distinct employers, fellows referred and placements by zone and sector."""
    return (
        distinct_engagements(engagement)
        .groupBy("geopolitical_zone", "sector")
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.count_distinct(employer_key("employer_name")).alias("employers"),
            _referred().alias("fellows_referred"),
            F.count_if(F.col("engagement_type") == "placement").alias("placements"),
        )
    )


def employer_activity_monthly(engagement: DataFrame) -> DataFrame:
    """Engagements, employers, centres and referrals per month and engagement type."""
    dated = distinct_engagements(engagement).withColumn("_date", parse_date("engagement_date"))
    return (
        dated.where(F.col("_date").isNotNull())
        .groupBy(F.trunc("_date", "month").alias("month"), F.col("engagement_type"))
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.count_distinct(employer_key("employer_name")).alias("employers"),
            F.count_distinct("alc_code").alias("centres"),
            _referred().alias("fellows_referred"),
        )
    )


def top_employers_by_referrals(engagement: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employers that referred the most fellows, ties by employer key."""
    per = (
        distinct_engagements(engagement)
        .where(F.col("employer_name").isNotNull())
        .groupBy(employer_key("employer_name").alias("employer"))
        .agg(
            _referred().alias("fellows_referred"),
            F.count(F.lit(1)).alias("engagements"),
            F.count_distinct("alc_code").alias("centres"),
            F.count_distinct("sector").alias("sectors"),
        )
    )
    top = per.orderBy(F.col("fellows_referred").desc(), F.col("employer").asc()).limit(k)
    w = Window.orderBy(F.col("fellows_referred").desc(), F.col("employer").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "employer",
        "fellows_referred",
        "engagements",
        "centres",
        "sectors",
    )


def cumulative_referrals(engagement: DataFrame) -> DataFrame:
    """Per employer and engagement date: that day's referrals and the running total to date."""
    dated = (
        distinct_engagements(engagement)
        .withColumn("engagement_date", parse_date("engagement_date"))
        .where(F.col("employer_name").isNotNull() & F.col("engagement_date").isNotNull())
    )
    per_day = dated.groupBy(employer_key("employer_name").alias("employer"), "engagement_date").agg(
        _referred().alias("day_referred"), F.count(F.lit(1)).alias("engagements")
    )
    w = (
        Window.partitionBy("employer")
        .orderBy("engagement_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("cumulative_referred", F.sum("day_referred").over(w))


def zone_employer_leads(engagement: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` employers that referred the most fellows in each zone, ranked 1..k per zone.

    Referrals are summed per zone and employer key over distinct engagement
    rows; ties go to the employer key in ascending order.
    """
    per = (
        distinct_engagements(engagement)
        .where(F.col("employer_name").isNotNull() & F.col("geopolitical_zone").isNotNull())
        .groupBy("geopolitical_zone", employer_key("employer_name").alias("employer"))
        .agg(_referred().alias("fellows_referred"), F.count(F.lit(1)).alias("engagements"))
    )
    return top_k_per_group(
        per,
        ["geopolitical_zone"],
        [F.col("fellows_referred").desc(), F.col("employer").asc()],
        k,
        "lead_rank",
        bucket_by="employer",
    )


def centre_employer_leads(unengaged_centres: DataFrame, engagement: DataFrame, k: int = 3) -> DataFrame:
    """For each centre no employer has engaged, the ``k`` leading referrers in its zone.

    Outreach starts with employers already placing fellows nearby.  Each
    centre gets at most ``k`` rows, so the output grows with the centres, not
    with centre-employer pairs; centres whose zone has no engaged employer
    are listed once with null lead columns so none drops out of the plan.
    """
    leads = zone_employer_leads(engagement, k)
    return unengaged_centres.join(leads, "geopolitical_zone", "left").select(
        "alc_code",
        "geopolitical_zone",
        F.col("fellows_present").alias("centre_fellows_present"),
        "lead_rank",
        "employer",
        "fellows_referred",
        "engagements",
    )
