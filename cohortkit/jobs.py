"""Runnable jobs: each reads the tables it needs from a tables folder and returns its result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``.  The
folder holds one ``<table>.parquet`` per table; the result is lazy, so the
caller decides whether to show, count or write it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans import (
    audit,
    centres,
    cleaning,
    contacts,
    employers,
    export,
    fellows,
    file_runs,
    history,
    landing,
    matching,
    programme,
    release,
    risk,
    runs,
    scorecard,
)
from cohortkit.runtime import work_dir
from cohortkit.sources import landed
from cohortkit.sources.tables import ALL_TABLES, ENGAGEMENT, INGEST_LEDGER, ROSTER, WEEKLY_LOG, Tables, table_path


def lowest_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return programme.lowest_completion(t.roster, t.weekly_log)


def absent_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return programme.absent_members(t.roster, t.survey)


def attendance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.attendance_trend(Tables(spark, tables_dir).weekly_log)


def certification_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return programme.certification_ranking(Tables(spark, tables_dir).roster)


def at_risk_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return programme.at_risk_members(t.roster, t.survey)


def absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return programme.absence_streaks(t.roster, t.survey)


def fellow_survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.fellow_survey_summary(t.roster, t.survey)


def never_responded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.never_responded(t.roster, t.survey)


def survey_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.survey_orphans(t.roster, t.survey)


def validate_fellow_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.validate_fellow_ids(Tables(spark, tables_dir).roster)


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.roster_exact_duplicates(Tables(spark, tables_dir).roster)


def keep_first_per_fellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.keep_first_per_fellow(Tables(spark, tables_dir).roster)


def earliest_enrolment_per_fellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.earliest_enrolment_per_fellow(Tables(spark, tables_dir).roster)


def normalise_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.normalise_states(t.roster, t.weekly_log, t.engagement)


def coerce_enrollment_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.coerce_enrollment_dates(Tables(spark, tables_dir).roster)


def standardise_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.standardise_phones(t.roster, t.survey)


def audit_missing_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.audit_missing_centres(
        {ROSTER: t.roster, WEEKLY_LOG: t.weekly_log, ENGAGEMENT: t.engagement}
    )


def tag_missing_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.tag_missing_centres(Tables(spark, tables_dir).roster)


def centre_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.centre_zone_lookup(Tables(spark, tables_dir).weekly_log)


def first_response_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return programme.first_response_per_week(Tables(spark, tables_dir).survey)


def centre_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scorecard.centre_scorecard(t.roster, t.weekly_log, t.survey, t.engagement)


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.cohort_funnel(t.roster, t.survey)


def completion_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.completion_by_zone(t.roster, t.weekly_log)


def survey_response_rate_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.survey_response_rate_by_week(t.roster, t.survey)


def score_trend_by_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.score_trend_by_track(t.roster, t.survey)


def employer_referrals_by_zone_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.employer_referrals_by_zone_sector(Tables(spark, tables_dir).engagement)


def employer_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.employer_activity_monthly(Tables(spark, tables_dir).engagement)


def top_employers_by_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.top_employers_by_referrals(Tables(spark, tables_dir).engagement)


def centre_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.centre_data_quality(Tables(spark, tables_dir).weekly_log)


def table_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.table_fingerprint({ROSTER: t.roster, WEEKLY_LOG: t.weekly_log, ENGAGEMENT: t.engagement})


def roster_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.roster_run_log(Tables(spark, tables_dir).roster)


def roster_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.roster_quarantine(Tables(spark, tables_dir).roster)


def clean_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_roster(Tables(spark, tables_dir).roster)


def clean_roster_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_roster_earliest(Tables(spark, tables_dir).roster)


def clean_weekly_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_weekly_log(Tables(spark, tables_dir).weekly_log)


def clean_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_survey(Tables(spark, tables_dir).survey)


def clean_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_engagement(Tables(spark, tables_dir).engagement)


def silent_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.silent_centres(Tables(spark, tables_dir).weekly_log)


def centre_employer_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    unengaged = centres.centres_without_engagement(t.weekly_log, t.engagement)
    return employers.centre_employer_leads(unengaged, t.engagement)


def centres_without_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return centres.centres_without_engagement(t.weekly_log, t.engagement)


def latest_contact_per_fellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fellows.latest_contact_per_fellow(Tables(spark, tables_dir).survey)


def score_distribution_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fellows.score_distribution_by_week(Tables(spark, tables_dir).survey)


def completion_by_track_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fellows.completion_by_track_cohort(Tables(spark, tables_dir).roster)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.column_profile({name: t.get(name) for name in ALL_TABLES})


def attendance_survey_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.attendance_survey_reconciliation(t.weekly_log, t.roster, t.survey)


def duplicate_log_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.duplicate_log_submissions(Tables(spark, tables_dir).weekly_log)


def zone_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return centres.zone_conflicts(t.weekly_log, t.engagement)


def late_survey_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fellows.late_survey_responses(Tables(spark, tables_dir).survey)


def attendance_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.attendance_week_over_week(Tables(spark, tables_dir).weekly_log)


def rolling_attendance_three_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.rolling_attendance(Tables(spark, tables_dir).weekly_log, window_weeks=3)


def cumulative_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.cumulative_referrals(Tables(spark, tables_dir).engagement)


def facilitator_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.facilitator_load(Tables(spark, tables_dir).weekly_log)


def centre_weekly_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return centres.centre_weekly_capacity(t.weekly_log, t.roster)


def centre_week_attendance_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.centre_week_attendance_pivot(Tables(spark, tables_dir).weekly_log)


def shared_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return contacts.shared_contacts(t.roster, t.survey)


def link_fellow_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return contacts.link_fellow_identities(t.roster, t.survey)


def approx_score_quantiles_by_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.approx_score_quantiles_by_track(t.roster, t.survey)


def approx_distinct_respondents_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fellows.approx_distinct_respondents_by_week(Tables(spark, tables_dir).survey)


def dropout_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return risk.dropout_risk_scores(t.roster, t.survey, t.weekly_log)


def detect_file_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.detect_file_kind(Tables(spark, tables_dir).landed_files)


def parse_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all landed files; files with records that do not parse are listed beside the stored result."""
    root = work_dir(spark, "parsed-files")
    landed.parse_landed_records(Tables(spark, tables_dir).landed_files).write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    landed.parse_errors(records).write.parquet(f"{root}/errors")
    return records.drop("values", "open_quote")


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.check_required_columns(Tables(spark, tables_dir).landed_files)


def file_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.file_fingerprint(Tables(spark, tables_dir).landed_files)


def skip_processed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return landed.skip_processed_files(t.landed_files, t.ledger)


def export_clean_roster_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned roster as numbered CSV lines; the text is also written under the checkpoint folder."""
    clean = cleaning.clean_roster(Tables(spark, tables_dir).roster)
    lines = export.numbered_lines(clean, "ingest_seq", export.CLEAN_ROSTER_CSV_COLUMNS)
    export.write_csv_text(lines, f"{work_dir(spark, 'clean-roster-csv')}/csv")
    return lines


def persist_clean_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the roster and every landed file, store each run under an id derived from its input, and list the runs."""
    t, root = Tables(spark, tables_dir), work_dir(spark, "clean-runs")
    runs.clean_and_persist_roster(t.roster, root)
    store = file_runs.FileRuns(spark, f"{root}/files")
    store.write(landed.file_statuses(t.landed_files, t.ledger))
    columns = ["run_id", "input", "rows_in", "rows_out", "status"]
    files = store.logs().withColumn("input", F.col("file_name")).select(columns)
    return runs.stored_runs(spark, root).withColumn("input", F.lit(ROSTER)).select(columns).unionByName(files)


def dropout_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store the dropout model; returns where it is and how it scores on the holdout."""
    t = Tables(spark, tables_dir)
    path = f"{work_dir(spark, 'dropout-model')}/model"
    return risk.store_and_evaluate(t.roster, t.survey, t.weekly_log, path)


def centre_respondent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.centre_respondent_trend(t.roster, t.survey)


def track_completion_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fellows.track_completion_trend(Tables(spark, tables_dir).roster)


def survey_contact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fellows.survey_contact_changes(Tables(spark, tables_dir).survey)


def load_landed_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new roster files into the roster, store it as a table for the analyses, and return it with its origins."""
    folder = work_dir(spark, "loaded-roster")
    landing.publish(spark, Tables(spark, tables_dir), (ROSTER,), folder)
    return landing.loaded_roster(spark, folder)


def load_landed_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new survey, weekly log and engagement files into their tables, store these, and return where each row came from."""
    folder = work_dir(spark, "loaded-activity")
    landing.publish(spark, Tables(spark, tables_dir), landing.ACTIVITY, folder)
    return landing.loaded_activity(spark, folder)


def clean_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the four tables, store each one's rows and log, and return the counts of the logs."""
    root = work_dir(spark, "table-runs")
    runs.clean_all_tables(spark, lambda name: spark.read.parquet(table_path(tables_dir, name)), root)
    return runs.table_logs(spark, root).select(
        "table_name",
        "rows_in",
        "rows_out",
        "rows_dropped",
        "rejected_rows",
        "exact_duplicate_rows",
        "duplicate_fellow_id",
        "missing_alc_code",
        "unparseable_date",
        "unrecognisable_phone",
        "status",
    )


def landed_file_run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed file on its own, store rows, quarantine and logs, and return what the logs say."""
    t, store = Tables(spark, tables_dir), file_runs.FileRuns(spark, work_dir(spark, "file-runs"))
    store.write(landed.file_statuses(t.landed_files, t.ledger))
    return store.logs().select("file_id", "kind", "status", "error", "rows_in", *file_runs.REASONS, "rows_out")


def rerun_processed_files(spark: SparkSession, tables_dir: str, deleted: str = "file_name like 'fellows\\_cohort\\_%'") -> DataFrame:
    """Run files again whose ledger entries meet the SQL condition ``deleted``; by default all roster files.

    Stores their rows and logs, and then the ledger without those entries and with the new ones.
    """
    t, root = Tables(spark, tables_dir), work_dir(spark, "rerun")
    remaining, found = file_runs.files_to_rerun(t.landed_files, t.ledger, F.expr(deleted))
    found = found.persist()
    processed = found.where(F.col("status") == landed.PROCESSED)
    file_runs.FileRuns(spark, root).write(processed.drop("deleted_entries"))
    landing.extended_ledger(remaining, processed).write.parquet(table_path(root, INGEST_LEDGER))
    return found.select("file_id", "content_md5", "deleted_entries", "status", "rows_in")


def weekly_absence_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who became absent, came back or stays absent once the newly landed files are in the tables."""
    before = Tables(spark, tables_dir)
    after = landing.publish(spark, before, landing.ALL_KINDS, work_dir(spark, "absence-changes"))
    return programme.absence_changes(
        programme.absent_members(before.roster, before.survey), programme.absent_members(after.roster, after.survey), after.roster
    )


def fellow_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.fellow_record_history(Tables(spark, tables_dir).landed_files)


def compare_roster_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes when a fellow's earliest enrolment is kept instead of the first loaded row."""
    roster = Tables(spark, tables_dir).roster
    return history.compare_versions(cleaning.clean_roster(roster), cleaning.clean_roster_earliest(roster))


def match_survey_to_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return matching.match_survey_to_roster(t.roster, t.survey)


def anonymised_fellow_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes for research. Pseudonyms are made with the secret in RELEASE_SECRET, or with a new one that nobody learns."""
    secret = os.environ.get("RELEASE_SECRET") or secrets.token_hex()
    return release.anonymised_release(Tables(spark, tables_dir).roster, secret.encode())


def attendance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.attendance_forecast(Tables(spark, tables_dir).weekly_log)


def survey_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fellows.survey_retention(t.roster, t.survey)
