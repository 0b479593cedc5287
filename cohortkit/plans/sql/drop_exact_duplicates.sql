-- Roster rows collapsed over all columns but ingest_seq, first loaded kept.
SELECT MIN(ingest_seq) AS ingest_seq, fellow_id, first_name, last_name, state, alc_code, cohort_number, track, enrollment_date, completion_status, certification_status, phone_number, COUNT(*) AS copies
FROM fellows_cohort GROUP BY fellow_id, first_name, last_name, state, alc_code, cohort_number, track, enrollment_date, completion_status, certification_status, phone_number
