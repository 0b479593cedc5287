-- Per centre and week: reported attendance and the centre's respondents.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept_all AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), kept AS (
  SELECT * FROM kept_all WHERE fellow_id IS NOT NULL
), vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
),
p AS (
  SELECT alc_code, week_number, CAST(SUM(fellows_present) AS BIGINT) AS fellows_present
  FROM vlog GROUP BY alc_code, week_number
), mem AS (SELECT fellow_id, alc_code FROM kept WHERE alc_code IS NOT NULL),
en AS (SELECT alc_code, COUNT(*) AS enrolled FROM mem GROUP BY alc_code),
ans AS (
  SELECT DISTINCT fellow_id, week AS week_number FROM reflection_survey
  WHERE fellow_id IS NOT NULL AND week IS NOT NULL
), rs AS (
  SELECT mem.alc_code, ans.week_number, COUNT(*) AS respondents
  FROM ans JOIN mem ON mem.fellow_id = ans.fellow_id GROUP BY mem.alc_code, ans.week_number
)
SELECT p.alc_code, p.week_number, p.fellows_present, coalesce(en.enrolled, 0) AS enrolled,
       coalesce(rs.respondents, 0) AS respondents, p.fellows_present - coalesce(rs.respondents, 0) AS gap
FROM p LEFT JOIN en ON en.alc_code = p.alc_code
       LEFT JOIN rs ON rs.alc_code = p.alc_code AND rs.week_number = p.week_number
