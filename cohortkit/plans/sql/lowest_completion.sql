-- The ten centres with the lowest completion rate in cohort 4, with their zone.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(enrollment_date AS DATE) END AS d
  FROM fellows_cohort
), kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), c AS (
  SELECT alc_code, COUNT(*) AS total_enrolled,
         COUNT(*) FILTER (WHERE completion_status = 'complete') AS total_completed
  FROM kept WHERE cohort_number = 4 AND alc_code IS NOT NULL
  GROUP BY alc_code HAVING COUNT(*) >= 3
), z AS (
  SELECT alc_code, geopolitical_zone FROM (
    SELECT alc_code, geopolitical_zone,
           ROW_NUMBER() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) AS rn
    FROM alc_weekly_log
    WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
  ) WHERE rn = 1
)
SELECT c.alc_code, z.geopolitical_zone, c.total_enrolled, c.total_completed,
       CAST((20000 * c.total_completed + c.total_enrolled) // (2 * c.total_enrolled) AS DOUBLE) / 100
         AS completion_rate_pct
FROM c LEFT JOIN z USING (alc_code)
ORDER BY completion_rate_pct, c.alc_code
LIMIT 10
