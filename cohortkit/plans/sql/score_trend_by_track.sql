-- Weekly mean score per track over first responses per fellow and week.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept_all AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), kept AS (
  SELECT * FROM kept_all WHERE fellow_id IS NOT NULL
), fr AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id, week
                                 ORDER BY response_timestamp ASC NULLS FIRST, ingest_seq) AS frn,
           COUNT(*) OVER (PARTITION BY fellow_id, week) AS fcount
    FROM reflection_survey WHERE fellow_id IS NOT NULL
  ) WHERE frn = 1
),
x AS (
  SELECT k.track, fr.week, fr.survey_score FROM fr JOIN kept k ON k.fellow_id = fr.fellow_id
  WHERE fr.week IS NOT NULL AND fr.survey_score IS NOT NULL
)
SELECT track, week, COUNT(*) AS responses, CAST(round(CAST(AVG(survey_score) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_score,
       MIN(survey_score) AS min_score, MAX(survey_score) AS max_score
FROM x GROUP BY track, week
