"""Centre-level views of the weekly attendance log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import rate_pct, ratio_half_up, strip_unicode
from cohortkit.plans.roster import kept_roster

ERROR_WEEK = 99


def valid_log(log: DataFrame, error_week: int = ERROR_WEEK) -> DataFrame:
    """Log rows that name a centre and a real week: alc_code and week_number set, week not the error value."""
    return log.where(
        F.col("alc_code").isNotNull()
        & F.col("week_number").isNotNull()
        & (F.col("week_number") != error_week)
    )


def latest_week(df: DataFrame, col: str):
    """The largest value of ``col`` as a scalar subquery, evaluated once per query."""
    return df.agg(F.max(col)).scalar()


def centre_zone_lookup(log: DataFrame) -> DataFrame:
    """Each centre's zone: the zone of its earliest valid week (then first loaded), and zones seen."""
    first = F.min(F.struct(F.col("week_number"), F.col("ingest_seq"), F.col("geopolitical_zone")))
    return (
        valid_log(log)
        .groupBy("alc_code")
        .agg(first.alias("_f"), F.count_distinct("geopolitical_zone").alias("zones_seen"))
        .select(
            "alc_code",
            F.col("_f.geopolitical_zone").alias("geopolitical_zone"),
            F.col("_f.week_number").alias("first_week"),
            "zones_seen",
        )
    )


def centre_zones(log: DataFrame) -> DataFrame:
    """alc_code -> geopolitical_zone, one row per centre with a valid log row."""
    return centre_zone_lookup(log).select("alc_code", "geopolitical_zone")


def attendance_trend(log: DataFrame, weeks: int = 8) -> DataFrame:
    """Attendance per session by zone and week over the last ``weeks`` reported weeks."""
    valid = valid_log(log)
    m = latest_week(valid, "week_number")
    return (
        valid.where(F.col("week_number") >= m - (weeks - 1))
        .groupBy("geopolitical_zone", "week_number")
        .agg(
            F.sum("sessions_held").cast("long").alias("total_sessions"),
            F.sum("fellows_present").cast("long").alias("total_fellows_present"),
            F.count(F.lit(1)).alias("alcs_reporting"),
        )
        .withColumn(
            "avg_fellows_per_session", ratio_half_up("total_fellows_present", "total_sessions")
        )
    )


def silent_centres(log: DataFrame, min_silent_weeks: int = 2) -> DataFrame:
    """Centres whose last valid report is at least ``min_silent_weeks`` before the latest week."""
    valid = valid_log(log)
    m = latest_week(valid, "week_number")
    per = valid.groupBy("alc_code").agg(
        F.max("week_number").alias("last_week"), F.count(F.lit(1)).alias("reports")
    )
    return (
        per.where(F.col("last_week") <= m - min_silent_weeks)
        .withColumn("weeks_silent", (m - F.col("last_week")).cast("int"))
        .join(centre_zones(log), "alc_code", "left")
        .select("alc_code", "last_week", "weeks_silent", "geopolitical_zone", "reports")
    )


def centres_without_engagement(log: DataFrame, engagement: DataFrame) -> DataFrame:
    """Reporting centres that no engagement row names (null engagement centres never match)."""
    per = valid_log(log).groupBy("alc_code").agg(
        F.max("week_number").alias("last_week"),
        F.coalesce(F.sum("fellows_present"), F.lit(0)).cast("long").alias("fellows_present"),
    )
    engaged = engagement.where(F.col("alc_code").isNotNull()).select("alc_code").distinct()
    return (
        per.join(engaged, "alc_code", "left_anti")
        .join(centre_zones(log), "alc_code", "left")
        .select("alc_code", "geopolitical_zone", "last_week", "fellows_present")
    )


def centre_data_quality(log: DataFrame, first_week: int = 1, last_week: int = 12) -> DataFrame:
    """Per centre: error weeks, resubmitted weeks, exact copies, zones, flagged and incomplete reports.

    Three aggregations, each shrinking the data: distinct reports, then
    centre-weeks, then centres.  All of them combine partially before the
    shuffle, so a centre with very many reports does not burden one task.
    """
    base = log.where(F.col("alc_code").isNotNull())
    cols = [c for c in base.columns if c != "ingest_seq"]
    week = F.col("week_number")
    in_range = week.isNotNull() & week.between(first_week, last_week)
    distinct_reports = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    per_week = distinct_reports.groupBy("alc_code", "week_number").agg(
        F.sum(n).alias("_rows"),
        F.sum(n - 1).alias("_copies"),
        F.sum(F.when(~in_range, n).otherwise(0)).alias("_bad"),
        F.sum(
            F.when(F.col("data_quality_flag").isNotNull() & (F.col("data_quality_flag") != "ok"), n)
            .otherwise(0)
        ).alias("_flagged"),
        F.sum(
            F.when(F.col("fellows_present").isNull() | F.col("sessions_held").isNull(), n).otherwise(0)
        ).alias("_incomplete"),
        F.sum(F.when(F.col("sessions_held") == 0, n).otherwise(0)).alias("_zero"),
        F.collect_set("geopolitical_zone").alias("_zones"),
    )
    return per_week.groupBy("alc_code").agg(
        F.sum("_rows").cast("long").alias("reports"),
        F.sum("_bad").cast("long").alias("bad_weeks"),
        F.count_if(in_range & (F.col("_rows") > 1)).alias("resubmitted_weeks"),
        F.sum("_copies").cast("long").alias("exact_copies"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_zones")))).cast("long").alias("zones"),
        F.sum("_flagged").cast("long").alias("flagged"),
        F.sum("_incomplete").cast("long").alias("incomplete"),
        F.sum("_zero").cast("long").alias("zero_session_reports"),
    )


def duplicate_log_submissions(log: DataFrame) -> DataFrame:
    """Centre-weeks reported more than once, with the number of differing versions."""
    valid = valid_log(log)
    cols = [c for c in valid.columns if c != "ingest_seq"]
    versions = valid.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingest_seq").alias("_first"),
        F.max("ingest_seq").alias("_last"),
    )
    return (
        versions.groupBy("alc_code", "week_number")
        .agg(
            F.sum("_n").cast("long").alias("reports"),
            F.count(F.lit(1)).alias("versions"),
            F.min("fellows_present").alias("min_present"),
            F.max("fellows_present").alias("max_present"),
            F.min("_first").alias("first_ingest_seq"),
            F.max("_last").alias("latest_ingest_seq"),
        )
        .where(F.col("reports") >= 2)
    )


def attendance_week_over_week(log: DataFrame) -> DataFrame:
    """Attendance per zone and week with the change from the zone's previous programme week."""
    per = valid_log(log).groupBy("geopolitical_zone", "week_number").agg(
        F.sum("fellows_present").cast("long").alias("fellows_present")
    )
    w = Window.partitionBy("geopolitical_zone").orderBy("week_number")
    prev_week = F.lag("week_number").over(w)
    prev = F.when(prev_week == F.col("week_number") - 1, F.lag("fellows_present").over(w))
    return (
        per.withColumn("prev_fellows_present", prev)
        .withColumn("change", F.col("fellows_present") - F.col("prev_fellows_present"))
        .withColumn("change_pct", ratio_half_up(F.col("change") * 100, "prev_fellows_present"))
    )


def rolling_attendance(log: DataFrame, window_weeks: int = 3) -> DataFrame:
    """Per centre and week, attendance and sessions over the trailing ``window_weeks`` programme weeks."""
    per = valid_log(log).groupBy("alc_code", "week_number").agg(
        F.coalesce(F.sum("fellows_present"), F.lit(0)).cast("long").alias("_present"),
        F.coalesce(F.sum("sessions_held"), F.lit(0)).cast("long").alias("_sessions"),
    )
    w = Window.partitionBy("alc_code").orderBy("week_number").rangeBetween(-(window_weeks - 1), 0)
    return per.select(
        "alc_code",
        "week_number",
        F.sum("_present").over(w).alias("present_3wk"),
        F.sum("_sessions").over(w).alias("sessions_3wk"),
        F.count(F.lit(1)).over(w).cast("int").alias("weeks_in_window"),
    ).withColumn("per_session_3wk", ratio_half_up("present_3wk", "sessions_3wk"))


def facilitator_load(log: DataFrame) -> DataFrame:
    """Centres, reports, weeks, sessions and attendance covered by each facilitator."""
    fac = strip_unicode("facilitator_name")
    return (
        valid_log(log)
        .withColumn("facilitator", fac)
        .where(F.col("facilitator").isNotNull() & (F.col("facilitator") != ""))
        .groupBy("facilitator")
        .agg(
            F.count_distinct("alc_code").alias("centres"),
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("week_number").alias("weeks"),
            F.coalesce(F.sum("sessions_held"), F.lit(0)).cast("long").alias("sessions"),
            F.coalesce(F.sum("fellows_present"), F.lit(0)).cast("long").alias("fellows_present"),
        )
    )


def centre_week_attendance_pivot(log: DataFrame, first_week: int = 1, last_week: int = 12) -> DataFrame:
    """A centre-by-week grid of summed attendance, one column per programme week."""
    weeks = list(range(first_week, last_week + 1))
    grid = (
        valid_log(log)
        .where(F.col("week_number").between(first_week, last_week))
        .groupBy("alc_code")
        .pivot("week_number", weeks)
        .agg(F.sum("fellows_present"))
    )
    return grid.select(
        "alc_code", *[F.col(str(w)).cast("long").alias(f"week_{w:02d}") for w in weeks]
    )


def zone_conflicts(log: DataFrame, engagement: DataFrame) -> DataFrame:
    """Centres seen in two or more zones across the weekly log and employer engagements."""
    both = F.col("alc_code").isNotNull() & F.col("geopolitical_zone").isNotNull()
    pairs = (
        valid_log(log).where(both).select("alc_code", "geopolitical_zone", F.lit(True).alias("_log"))
    ).unionByName(
        engagement.where(both).select("alc_code", "geopolitical_zone", F.lit(False).alias("_log"))
    )
    per = pairs.groupBy("alc_code").agg(
        F.sort_array(F.collect_set("geopolitical_zone")).alias("zones"),
        F.count_if(F.col("_log")).alias("log_rows"),
        F.count_if(~F.col("_log")).alias("engagement_rows"),
    )
    zones = centre_zones(log).withColumnRenamed("geopolitical_zone", "log_zone")
    return (
        per.where(F.size("zones") >= 2)
        .join(zones, "alc_code", "left")
        .select("alc_code", "zones", "log_rows", "engagement_rows", "log_zone")
    )


def centre_weekly_capacity(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Per centre and week: attendance per session in its latest report against its enrolled fellows.

    A resubmitted report replaces the earlier one, so the figures are those
    of the latest report (largest ingest_seq) for the centre and week, while
    ``reports`` says how many were filed.  ``attendance_pct`` is the share of
    the centre's enrolled fellows present at an average session; centres low
    on it have spare places, centres near or over 100 need more facilitators.
    The latest report's values are taken with ``max_by`` over the unique
    ingest_seq inside one aggregation; its buffers are fixed-width, so Spark
    hash-aggregates map-side and a centre with very many reports costs no
    more in the shuffle than any other.
    """
    per = valid_log(log).groupBy("alc_code", "week_number").agg(
        F.count(F.lit(1)).alias("reports"),
        F.max_by("fellows_present", "ingest_seq").alias("_present"),
        F.max_by("sessions_held", "ingest_seq").alias("_sessions"),
    )
    enrolled = (
        kept_roster(roster, keep=["alc_code"])
        .where(F.col("alc_code").isNotNull())
        .groupBy("alc_code")
        .agg(F.count(F.lit(1)).alias("enrolled"))
    )
    present, sessions = F.col("_present"), F.col("_sessions")
    return per.join(enrolled, "alc_code", "left").select(
        "alc_code",
        "week_number",
        "reports",
        present.alias("fellows_present"),
        sessions.alias("sessions_held"),
        ratio_half_up(present, sessions).alias("present_per_session"),
        F.coalesce("enrolled", F.lit(0)).alias("enrolled"),
        rate_pct(present, sessions.cast("long") * F.col("enrolled")).alias("attendance_pct"),
    )


#: How much an earlier week counts for a forecast, compared with the week after it.
FORECAST_DECAY = 0.9


def attendance_forecast(log: DataFrame, decay: float = FORECAST_DECAY) -> DataFrame:
    """Per centre, a forecast of the coming week's attendance, and one of the latest week from the weeks before it.

    A forecast is the mean of the logarithms of a centre's attendance, in which older weeks count less. It errs
    less than the last report alone, because single weeks vary a lot around a centre's level. ``backtest`` and
    ``actual`` show by how much. Centres without a report before the latest week have no row.
    """
    valid = F.col("alc_code").isNotNull() & F.col("week_number").between(1, 12) & (F.col("fellows_present") >= 0)
    weeks = log.where(valid).groupBy("alc_code", "week_number").agg(F.max_by("fellows_present", "ingest_seq").alias("present"))
    latest = log.where(valid).agg(F.max("week_number")).scalar()
    weeks = weeks.withColumn("_latest", latest)
    weight = F.pow(F.lit(decay), F.col("_latest") - F.col("week_number"))

    def forecast(include: Column) -> Column:
        share = F.when(include, weight)
        return F.greatest(F.expm1(F.sum(F.log1p("present") * share) / F.sum(share)), F.lit(0.0))

    before = F.col("week_number") < F.col("_latest")
    return (
        weeks.groupBy("alc_code")
        .agg(
            F.max(F.when(~before, F.col("present"))).alias("actual"),
            forecast(before).alias("backtest"),
            forecast(F.lit(True)).alias("forecast"),
        )
        .where(F.col("backtest").isNotNull())
    )
