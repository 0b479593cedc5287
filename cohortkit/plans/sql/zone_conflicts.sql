-- Centres seen in more than one zone across the log and engagements.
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
  SELECT alc_code, geopolitical_zone, true AS is_log FROM vlog WHERE geopolitical_zone IS NOT NULL
  UNION ALL
  SELECT alc_code, geopolitical_zone, false AS is_log FROM employer_engagement
  WHERE alc_code IS NOT NULL AND geopolitical_zone IS NOT NULL
), g AS (
  SELECT alc_code, list_sort(list_distinct(list(geopolitical_zone))) AS zones,
         COUNT(*) FILTER (WHERE is_log) AS log_rows, COUNT(*) FILTER (WHERE NOT is_log) AS engagement_rows
  FROM p GROUP BY alc_code
)
SELECT g.alc_code, g.zones, g.log_rows, g.engagement_rows, zl.geopolitical_zone AS log_zone
FROM g LEFT JOIN zl ON zl.alc_code = g.alc_code WHERE len(g.zones) >= 2
