-- Per centre and week, attendance and sessions over the trailing three weeks.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
),
p AS (
  SELECT alc_code, week_number, coalesce(SUM(fellows_present), 0) AS pr, coalesce(SUM(sessions_held), 0) AS se
  FROM vlog GROUP BY alc_code, week_number
), w AS (
  SELECT a.alc_code, a.week_number, CAST(SUM(b.pr) AS BIGINT) AS present_3wk, CAST(SUM(b.se) AS BIGINT) AS sessions_3wk,
         CAST(COUNT(*) AS INTEGER) AS weeks_in_window
  FROM p a JOIN p b ON b.alc_code = a.alc_code AND b.week_number BETWEEN a.week_number - 2 AND a.week_number
  GROUP BY a.alc_code, a.week_number
)
SELECT *, CASE WHEN (sessions_3wk) <> 0 THEN CAST((200 * (present_3wk) + (sessions_3wk)) // (2 * (sessions_3wk)) AS DOUBLE) / 100 END AS per_session_3wk FROM w
