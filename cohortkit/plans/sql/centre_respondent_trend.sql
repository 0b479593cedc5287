-- Per centre and week: respondents among its fellows, their share and the weekly change.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept_all AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), kept AS (
  SELECT * FROM kept_all WHERE fellow_id IS NOT NULL
),
mem AS (SELECT fellow_id, alc_code FROM kept WHERE alc_code IS NOT NULL),
en AS (SELECT alc_code, COUNT(*) AS enrolled FROM mem GROUP BY alc_code),
ans AS (SELECT DISTINCT fellow_id, week FROM reflection_survey WHERE fellow_id IS NOT NULL AND week IS NOT NULL),
weeks AS (SELECT alc_code, unnest(generate_series(1, (SELECT MAX(week) FROM reflection_survey))) AS week FROM en),
rs AS (
  SELECT w.alc_code, w.week, COUNT(x.fellow_id) AS respondents
  FROM weeks w LEFT JOIN (SELECT mem.alc_code, ans.week, ans.fellow_id FROM ans JOIN mem ON mem.fellow_id = ans.fellow_id) x
    ON x.alc_code = w.alc_code AND x.week = w.week
  GROUP BY w.alc_code, w.week
)
SELECT a.alc_code, a.week, en.enrolled, a.respondents, CASE WHEN (en.enrolled) <> 0 THEN CAST((20000 * (a.respondents) + (en.enrolled)) // (2 * (en.enrolled)) AS DOUBLE) / 100 END AS response_rate_pct,
       b.respondents AS prev_respondents, a.respondents - b.respondents AS change
FROM rs a JOIN en ON en.alc_code = a.alc_code
LEFT JOIN rs b ON b.alc_code = a.alc_code AND b.week = a.week - 1
