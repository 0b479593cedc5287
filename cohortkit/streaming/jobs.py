"""Incremental jobs over files landing in a folder.

Each job reads new Parquet files from ``landing_dir`` as a stream, keeps its
offsets in ``state_dir/checkpoint`` and its stored results under
``state_dir``, processes everything available, and returns the current
result.  Running it again later picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.fellows import contact_candidates, contacts_view
from cohortkit.sources.files import landed_file_stream
from cohortkit.sources.tables import LANDED_FILES, ROSTER, SURVEY, WEEKLY_LOG
from cohortkit.streaming import survey as survey_streams
from cohortkit.streaming.ingest import LandedFileIngest
from cohortkit.streaming.runner import landing_stream, run_until_caught_up
from cohortkit.streaming.tables import ATTENDANCE_KEYS, attendance_view, centre_attendance, current_roster, current_table

SURVEY_COLUMNS = (
    "ingest_seq",
    "fellow_id",
    "week",
    "response_timestamp",
    "survey_score",
    "phone_number",
    "email",
    "received_at",
)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def stream_weekly_response_counts(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Responses, distinct respondents, scored responses and mean score per week, kept current."""
    counter = survey_streams.weekly_counter(spark, f"{state_dir}/weekly")
    stream = landing_stream(spark, landing_dir, SURVEY, max_files_per_trigger)
    run_until_caught_up(stream, counter.process, f"{state_dir}/checkpoint")
    return _or_empty(
        spark,
        survey_streams.weekly_response_counts(counter),
        "week int, responses bigint, respondents bigint, scored bigint, avg_score double",
    )


def stream_daily_responses(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Responses, respondents and kiosk share per response day; late rows revise earlier days."""
    counter = survey_streams.daily_counter(spark, f"{state_dir}/daily")
    stream = landing_stream(spark, landing_dir, SURVEY, max_files_per_trigger)
    stream = survey_streams.with_response_day(stream)
    run_until_caught_up(stream, counter.process, f"{state_dir}/checkpoint")
    return _or_empty(
        spark,
        survey_streams.daily_responses(counter),
        "day date, responses bigint, respondents bigint, kiosk_share_pct double",
    )


def stream_survey_dedup(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Each distinct survey response once, in arrival order."""
    dedup = survey_streams.SurveyDeduplicator(spark, f"{state_dir}/dedup")
    stream = landing_stream(spark, landing_dir, SURVEY, max_files_per_trigger)
    run_until_caught_up(stream, dedup.process, f"{state_dir}/checkpoint")
    return _or_empty(
        spark,
        dedup.result(SURVEY_COLUMNS),
        "ingest_seq bigint, fellow_id string, week int, response_timestamp timestamp_ntz, "
        "survey_score double, phone_number string, email string, received_at timestamp_ntz",
    )


def stream_centre_attendance(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """The latest attendance report per centre and week, upserted as reports arrive."""
    stream = landing_stream(spark, landing_dir, WEEKLY_LOG, max_files_per_trigger)
    current = current_table(centre_attendance(stream), ATTENDANCE_KEYS, state_dir)
    return _or_empty(
        spark,
        None if current is None else attendance_view(current),
        "alc_code string, week_number int, reports bigint, latest_ingest_seq bigint, "
        "fellows_present int, sessions_held int, geopolitical_zone string",
    )


def upsert_roster(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """The current roster, merged batch by batch by fellow id keeping the earliest enrolment."""
    stream = landing_stream(spark, landing_dir, ROSTER, max_files_per_trigger)
    return _or_empty(
        spark,
        current_table(current_roster(stream), ["fellow_id"], state_dir),
        "ingest_seq bigint, fellow_id string, first_name string, last_name string, state string, "
        "alc_code string, cohort_number int, track string, enrollment_date date, "
        "completion_status string, certification_status string, phone_number string",
    )


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    initial_ledger: DataFrame,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Ingest newly landed files: one status row per file (processed, skipped_duplicate, rejected).

    Clean rows are stored under ``state_dir/clean/<table>`` by content hash,
    a run log for every file under ``state_dir/run_logs``, and the
    processed hashes are appended to ``state_dir/ledger`` after the outputs.
    """
    ingest = LandedFileIngest(spark, state_dir, initial_ledger)
    stream = landing_stream(spark, landing_dir, LANDED_FILES, max_files_per_trigger)
    run_until_caught_up(stream, ingest.process, f"{state_dir}/checkpoint")
    return _or_empty(
        spark,
        ingest.results(),
        "file_id bigint, file_name string, content_md5 string, kind string, status string, rows_in int",
    )


def ingest_inbox_folder(
    spark: SparkSession,
    inbox_dir: str,
    state_dir: str,
    initial_ledger: DataFrame,
    max_files_per_trigger: int = 100,
) -> DataFrame:
    """Like ``ingest_landed_files``, for raw files dropped into a folder (read whole, oldest first)."""
    ingest = LandedFileIngest(spark, state_dir, initial_ledger)
    stream = landed_file_stream(spark, inbox_dir, max_files_per_trigger)
    run_until_caught_up(stream, ingest.process, f"{state_dir}/checkpoint")
    return _or_empty(
        spark,
        ingest.results(),
        "file_id bigint, file_name string, content_md5 string, kind string, status string, rows_in int",
    )


def stream_latest_contacts(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Each fellow's latest phone and e-mail, merged into a contacts table as survey files arrive."""
    stream = landing_stream(spark, landing_dir, SURVEY, max_files_per_trigger)
    current = current_table(contact_candidates(stream), ["fellow_id"], state_dir)
    return _or_empty(
        spark, None if current is None else contacts_view(current), "fellow_id string, phone string, email string, last_response_at timestamp_ntz"
    )
