-- Centre-weeks reported more than once, with distinct versions.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
),
v AS (
  SELECT alc_code, week_number, fellows_present, COUNT(*) AS n, MIN(ingest_seq) AS f, MAX(ingest_seq) AS l
  FROM vlog GROUP BY alc_code, week_number, state, geopolitical_zone, fellows_present, sessions_held, facilitator_name, data_quality_flag
)
SELECT alc_code, week_number, CAST(SUM(n) AS BIGINT) AS reports, COUNT(*) AS versions,
       MIN(fellows_present) AS min_present, MAX(fellows_present) AS max_present,
       MIN(f) AS first_ingest_seq, MAX(l) AS latest_ingest_seq
FROM v GROUP BY alc_code, week_number HAVING SUM(n) >= 2
