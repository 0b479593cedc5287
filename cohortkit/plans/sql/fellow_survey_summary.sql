-- Per rostered fellow: distinct responses, weeks answered, last week, first response and mean score.
WITH f AS (SELECT DISTINCT fellow_id FROM fellows_cohort WHERE fellow_id IS NOT NULL),
s AS (
  SELECT DISTINCT fellow_id, week, response_timestamp, survey_score, phone_number, email
  FROM reflection_survey WHERE fellow_id IS NOT NULL
), a AS (
  SELECT fellow_id, COUNT(*) AS responses, COUNT(DISTINCT week) AS weeks_answered, MAX(week) AS last_week,
         MIN(response_timestamp) AS first_response_at, AVG(survey_score) AS avg_score
  FROM s GROUP BY fellow_id
)
SELECT f.fellow_id, coalesce(a.responses, 0) AS responses, coalesce(a.weeks_answered, 0) AS weeks_answered,
       a.last_week, a.first_response_at, a.avg_score
FROM f LEFT JOIN a USING (fellow_id)
