-- Completion rate per track and cohort with the change from the previous cohort.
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
         COUNT(*) FILTER (WHERE completion_status = 'complete') AS completed
  FROM kept WHERE cohort_number IS NOT NULL GROUP BY track, cohort_number
), p AS (SELECT *, CASE WHEN (enrolled) <> 0 THEN CAST((20000 * (completed) + (enrolled)) // (2 * (enrolled)) AS DOUBLE) / 100 END AS completion_rate_pct FROM g)
SELECT a.track, a.cohort_number, a.enrolled, a.completed, a.completion_rate_pct,
       prev_completion_rate_pct,
       CAST(round(CAST(a.completion_rate_pct - prev_completion_rate_pct AS DECIMAL(38, 10)), 2) AS DOUBLE) AS change_pct_points
FROM (SELECT *, LAG(completion_rate_pct) OVER (PARTITION BY track ORDER BY cohort_number) AS prev_completion_rate_pct FROM p) a
