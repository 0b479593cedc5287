-- Attendance per session by zone and week over the last eight reported weeks.
WITH v AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
), g AS (
  SELECT geopolitical_zone, week_number,
         CAST(SUM(sessions_held) AS BIGINT) AS total_sessions,
         CAST(SUM(fellows_present) AS BIGINT) AS total_fellows_present,
         COUNT(*) AS alcs_reporting
  FROM v WHERE week_number >= (SELECT MAX(week_number) FROM v) - 7
  GROUP BY geopolitical_zone, week_number
)
SELECT *, CASE WHEN total_sessions <> 0 THEN
         CAST((200 * total_fellows_present + total_sessions) // (2 * total_sessions) AS DOUBLE) / 100 END
         AS avg_fellows_per_session
FROM g
