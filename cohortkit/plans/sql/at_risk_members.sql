-- Incomplete fellows enrolled before 2024-02-18 with no deduplicated response in week 11 or later.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(enrollment_date AS DATE) END AS d
  FROM fellows_cohort
), kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1 AND fellow_id IS NOT NULL
), s AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id, week
                                 ORDER BY response_timestamp ASC NULLS FIRST, ingest_seq) AS rn
    FROM reflection_survey WHERE fellow_id IS NOT NULL
  ) WHERE rn = 1
), f AS (
  SELECT fellow_id, MAX(week) AS last_survey_week,
         round(CAST(AVG(survey_score) AS DECIMAL(38, 10)), 2) AS avg_survey_score,
         bool_or(week >= 11) AS recent
  FROM s GROUP BY fellow_id
)
SELECT k.fellow_id, k.alc_code, k.state, k.track, k.cohort_number, k.d AS enrollment_date,
       CAST(f.last_survey_week AS INTEGER) AS last_survey_week,
       CAST(f.avg_survey_score AS DOUBLE) AS avg_survey_score, 'AT-RISK' AS risk_flag
FROM kept k LEFT JOIN f USING (fellow_id)
WHERE k.completion_status = 'incomplete' AND k.d < DATE '2024-02-18' AND NOT coalesce(f.recent, false)
