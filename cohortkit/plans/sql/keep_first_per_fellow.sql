-- Per fellow id: first loaded row, rows and distinct rows.
WITH d AS (
  SELECT fellow_id, MIN(ingest_seq) AS s, COUNT(*) AS n FROM fellows_cohort
  WHERE fellow_id IS NOT NULL GROUP BY fellow_id, first_name, last_name, state, alc_code, cohort_number, track, enrollment_date, completion_status, certification_status, phone_number
)
SELECT fellow_id, MIN(s) AS ingest_seq, CAST(SUM(n) AS BIGINT) AS rows_for_id, COUNT(*) AS distinct_rows
FROM d GROUP BY fellow_id
