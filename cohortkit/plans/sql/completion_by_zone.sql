-- Completion and certification rates by the zone of each fellow's centre.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept_all AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), kept AS (
  SELECT * FROM kept_all WHERE fellow_id IS NOT NULL
), vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
), zl AS (
  SELECT alc_code, geopolitical_zone FROM (
    SELECT alc_code, geopolitical_zone,
           ROW_NUMBER() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) AS zrn
    FROM vlog
  ) WHERE zrn = 1
),
g AS (
  SELECT zl.geopolitical_zone, COUNT(*) AS enrolled,
         COUNT(*) FILTER (WHERE k.completion_status = 'complete') AS completed,
         COUNT(*) FILTER (WHERE k.certification_status = 'certified') AS certified,
         COUNT(DISTINCT k.alc_code) AS centres
  FROM kept k LEFT JOIN zl ON zl.alc_code = k.alc_code GROUP BY zl.geopolitical_zone
)
SELECT geopolitical_zone, enrolled, completed, certified,
       CASE WHEN (enrolled) <> 0 THEN CAST((20000 * (completed) + (enrolled)) // (2 * (enrolled)) AS DOUBLE) / 100 END AS completion_rate_pct,
       CASE WHEN (enrolled) <> 0 THEN CAST((20000 * (certified) + (enrolled)) // (2 * (enrolled)) AS DOUBLE) / 100 END AS certification_rate_pct, centres
FROM g
