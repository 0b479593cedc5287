-- Centres with no valid report in the last two weeks.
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
m AS (SELECT MAX(week_number) AS m FROM vlog),
p AS (SELECT alc_code, MAX(week_number) AS last_week, COUNT(*) AS reports FROM vlog GROUP BY alc_code)
SELECT p.alc_code, p.last_week, CAST(m.m - p.last_week AS INTEGER) AS weeks_silent, zl.geopolitical_zone, p.reports
FROM p CROSS JOIN m LEFT JOIN zl ON zl.alc_code = p.alc_code
WHERE p.last_week <= m.m - 2
