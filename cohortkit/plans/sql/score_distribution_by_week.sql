-- Count and share of each score value per week.
WITH s AS (
  SELECT week, survey_score, COUNT(*) AS responses FROM reflection_survey
  WHERE week IS NOT NULL AND survey_score IS NOT NULL GROUP BY week, survey_score
)
SELECT week, survey_score, responses,
       CASE WHEN (SUM(responses) OVER (PARTITION BY week)) <> 0 THEN CAST((20000 * (responses) + (SUM(responses) OVER (PARTITION BY week))) // (2 * (SUM(responses) OVER (PARTITION BY week))) AS DOUBLE) / 100 END AS share_pct
FROM s
