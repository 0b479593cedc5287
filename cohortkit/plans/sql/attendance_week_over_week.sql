-- Attendance per zone and week with the change from the previous week.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
),
p AS (
  SELECT geopolitical_zone, week_number, CAST(SUM(fellows_present) AS BIGINT) AS fellows_present
  FROM vlog GROUP BY geopolitical_zone, week_number
)
SELECT a.geopolitical_zone, a.week_number, a.fellows_present, b.fellows_present AS prev_fellows_present,
       a.fellows_present - b.fellows_present AS change,
       CASE WHEN b.fellows_present IS NOT NULL AND b.fellows_present <> 0 THEN (CASE WHEN (a.fellows_present - b.fellows_present) < 0 THEN -1.0 ELSE 1.0 END) * CAST((20000 * abs(a.fellows_present - b.fellows_present) + b.fellows_present) // (2 * b.fellows_present) AS DOUBLE) / 100 END AS change_pct
FROM p a LEFT JOIN p b
  ON a.geopolitical_zone IS NOT DISTINCT FROM b.geopolitical_zone AND b.week_number = a.week_number - 1
