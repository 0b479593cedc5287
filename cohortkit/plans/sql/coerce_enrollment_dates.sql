-- Roster enrolment text parsed as an ISO date, null when unparseable.
SELECT ingest_seq, enrollment_date AS enrollment_date_raw, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS enrollment_date,
       (CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END) IS NULL AS unparseable
FROM fellows_cohort
