-- Completion and certification rates per track and cohort.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept_all AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), kept AS (
  SELECT * FROM kept_all WHERE fellow_id IS NOT NULL
),
g AS (
  SELECT track, cohort_number, COUNT(*) AS enrolled,
         COUNT(*) FILTER (WHERE completion_status = 'complete') AS completed,
         COUNT(*) FILTER (WHERE certification_status = 'certified') AS certified
  FROM kept GROUP BY track, cohort_number
)
SELECT *, CASE WHEN (enrolled) <> 0 THEN CAST((20000 * (completed) + (enrolled)) // (2 * (enrolled)) AS DOUBLE) / 100 END AS completion_rate_pct, CASE WHEN (enrolled) <> 0 THEN CAST((20000 * (certified) + (enrolled)) // (2 * (enrolled)) AS DOUBLE) / 100 END AS certification_rate_pct
FROM g
