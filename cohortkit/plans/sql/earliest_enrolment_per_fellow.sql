-- Per fellow id (nulls one group): the row with the earliest ISO enrolment date.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort),
k AS (
  SELECT fellow_id, ingest_seq, d,
         ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn,
         COUNT(*) OVER (PARTITION BY fellow_id) AS n
  FROM r
)
SELECT fellow_id, ingest_seq, d AS enrollment_date, n AS rows_for_id FROM k WHERE rn = 1
