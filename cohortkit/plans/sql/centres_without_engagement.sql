-- Reporting centres no engagement row names.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
), zl AS (
  SELECT alc_code, geopolitical_zone FROM (
    SELECT alc_code, geopolitical_zone,
           ROW_NUMBER() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) AS zrn
    FROM vlog
  ) WHERE zrn = 1
),
p AS (
  SELECT alc_code, MAX(week_number) AS last_week, CAST(coalesce(SUM(fellows_present), 0) AS BIGINT) AS fellows_present
  FROM vlog GROUP BY alc_code
)
SELECT p.alc_code, zl.geopolitical_zone, p.last_week, p.fellows_present
FROM p LEFT JOIN zl ON zl.alc_code = p.alc_code
WHERE NOT EXISTS (SELECT 1 FROM employer_engagement e WHERE e.alc_code = p.alc_code)
