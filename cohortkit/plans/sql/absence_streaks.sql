-- Every run of three or more consecutive weeks 1..M in which a rostered fellow sent no survey.
WITH m AS (SELECT MAX(week) AS m FROM reflection_survey),
f AS (SELECT DISTINCT fellow_id FROM fellows_cohort WHERE fellow_id IS NOT NULL),
wk AS (SELECT CAST(w AS INTEGER) AS week FROM m, range(1, m.m + 1) t(w)),
resp AS (
  SELECT DISTINCT fellow_id, week FROM reflection_survey
  WHERE fellow_id IS NOT NULL AND week IS NOT NULL
), grid AS (
  SELECT f.fellow_id, wk.week, r.fellow_id IS NOT NULL AS answered
  FROM f CROSS JOIN wk LEFT JOIN resp r ON r.fellow_id = f.fellow_id AND r.week = wk.week
), runs AS (
  SELECT fellow_id, week, answered,
         week - ROW_NUMBER() OVER (PARTITION BY fellow_id, answered ORDER BY week) AS grp
  FROM grid
), streaks AS (
  SELECT fellow_id, CAST(MIN(week) AS INTEGER) AS first_missed_week, CAST(MAX(week) AS INTEGER) AS last_missed_week
  FROM runs WHERE NOT answered GROUP BY fellow_id, grp
)
SELECT s.fellow_id, s.first_missed_week, s.last_missed_week,
       CAST(s.last_missed_week - s.first_missed_week + 1 AS INTEGER) AS weeks_missed,
       EXISTS (SELECT 1 FROM resp r WHERE r.fellow_id = s.fellow_id AND r.week = s.last_missed_week + 1) AS returned
FROM streaks s
WHERE s.last_missed_week - s.first_missed_week + 1 >= 3
