-- Each centre's zone from its earliest valid week, and zones seen.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
),
z AS (
  SELECT alc_code, geopolitical_zone, week_number,
         ROW_NUMBER() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) AS rn
  FROM vlog
), c AS (SELECT alc_code, COUNT(DISTINCT geopolitical_zone) AS zones_seen FROM vlog GROUP BY alc_code)
SELECT z.alc_code, z.geopolitical_zone, z.week_number AS first_week, c.zones_seen
FROM z JOIN c USING (alc_code) WHERE z.rn = 1
