-- Per centre: bad weeks, resubmissions, exact copies, zones, flags, gaps.
WITH b AS (SELECT * FROM alc_weekly_log WHERE alc_code IS NOT NULL),
cp AS (
  SELECT alc_code, SUM(n - 1) AS copies FROM (
    SELECT alc_code, COUNT(*) AS n FROM b GROUP BY alc_code, week_number, state, geopolitical_zone, fellows_present, sessions_held, facilitator_name, data_quality_flag
  ) GROUP BY alc_code
), rw AS (
  SELECT alc_code, COUNT(*) AS resub FROM (
    SELECT alc_code, week_number FROM b WHERE week_number BETWEEN 1 AND 12
    GROUP BY alc_code, week_number HAVING COUNT(*) > 1
  ) GROUP BY alc_code
), m AS (
  SELECT alc_code, COUNT(*) AS reports,
         COUNT(*) FILTER (WHERE week_number IS NULL OR week_number NOT BETWEEN 1 AND 12) AS bad_weeks,
         COUNT(DISTINCT geopolitical_zone) AS zones,
         COUNT(*) FILTER (WHERE data_quality_flag IS NOT NULL AND data_quality_flag <> 'ok') AS flagged,
         COUNT(*) FILTER (WHERE fellows_present IS NULL OR sessions_held IS NULL) AS incomplete,
         COUNT(*) FILTER (WHERE sessions_held = 0) AS zero_session_reports
  FROM b GROUP BY alc_code
)
SELECT m.alc_code, m.reports, m.bad_weeks, coalesce(rw.resub, 0) AS resubmitted_weeks,
       CAST(cp.copies AS BIGINT) AS exact_copies, m.zones, m.flagged, m.incomplete, m.zero_session_reports
FROM m LEFT JOIN rw ON rw.alc_code = m.alc_code LEFT JOIN cp ON cp.alc_code = m.alc_code
