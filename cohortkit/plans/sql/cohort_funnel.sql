-- Per cohort: enrolled, surveyed, active in weeks 11-12, completed, certified.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept_all AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), kept AS (
  SELECT * FROM kept_all WHERE fellow_id IS NOT NULL
),
a AS (
  SELECT fellow_id, bool_or(week IN (11, 12)) AS active FROM reflection_survey
  WHERE fellow_id IS NOT NULL GROUP BY fellow_id
), g AS (
  SELECT k.cohort_number, COUNT(*) AS enrolled, COUNT(a.fellow_id) AS surveyed,
         COUNT(*) FILTER (WHERE a.active) AS active_at_end,
         COUNT(*) FILTER (WHERE k.completion_status = 'complete') AS completed,
         COUNT(*) FILTER (WHERE k.certification_status = 'certified') AS certified
  FROM kept k LEFT JOIN a ON a.fellow_id = k.fellow_id GROUP BY k.cohort_number
)
SELECT *, CASE WHEN (enrolled) <> 0 THEN CAST((20000 * (completed) + (enrolled)) // (2 * (enrolled)) AS DOUBLE) / 100 END AS completion_rate_pct FROM g
