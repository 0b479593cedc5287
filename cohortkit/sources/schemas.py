"""Declared schemas of the programme's stored tables.

Reading with a declared schema skips the footer read that schema inference
needs and makes a missing or retyped column visible at once.  Raw text stays
text: enrolment and engagement dates are strings until a cleaner parses them.
"""

from __future__ import annotations

# Each schema is a DDL string, which DataFrameReader.schema accepts as it is.
TABLE_SCHEMAS: dict[str, str] = dict(
    {
        "fellows_cohort": (
            "ingest_seq bigint, fellow_id string, first_name string, last_name string, state string, "
            "alc_code string, cohort_number int, track string, enrollment_date string, "
            "completion_status string, certification_status string, phone_number string"
        ),
        "reflection_survey": (
            "ingest_seq bigint, fellow_id string, week int, response_timestamp timestamp_ntz, "
            "survey_score double, phone_number string, email string, received_at timestamp_ntz"
        ),
        "alc_weekly_log": (
            "ingest_seq bigint, alc_code string, week_number int, state string, geopolitical_zone string, "
            "fellows_present int, sessions_held int, facilitator_name string, data_quality_flag string"
        ),
        "employer_engagement": (
            "ingest_seq bigint, employer_name string, sector string, state string, geopolitical_zone string, "
            "engagement_type string, engagement_date string, alc_code string, fellows_referred int"
        ),
        "landed_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, content string",
        "ingest_ledger": (
            "entry_id bigint, content_md5 string, file_name string, processed_at timestamp_ntz, status string"
        ),
    }
)
