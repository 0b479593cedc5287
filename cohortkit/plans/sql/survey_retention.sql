-- Of the fellows who first answered in a week, how many answered in each later week, and then or later.
WITH r AS (
  SELECT DISTINCT fellow_id, week FROM reflection_survey
  WHERE week BETWEEN 1 AND 12 AND regexp_full_match(fellow_id, 'FLW-[0-9]{8}') AND fellow_id IN (SELECT fellow_id FROM fellows_cohort)
), f AS (SELECT fellow_id, min(week) AS first_week, max(week) AS last_week FROM r GROUP BY fellow_id),
w AS (SELECT unnest(range(1, (SELECT max(week) FROM reflection_survey WHERE week BETWEEN 1 AND 12) + 1)) AS week),
n AS (
  SELECT f.first_week, CAST(w.week AS INTEGER) AS week, COUNT(*) AS fellows, COUNT(r.fellow_id) AS answered,
         COUNT(*) FILTER (f.last_week >= w.week) AS still_active
  FROM f JOIN w ON w.week >= f.first_week LEFT JOIN r ON r.fellow_id = f.fellow_id AND r.week = w.week
  GROUP BY f.first_week, w.week
)
SELECT *, floor((still_active * 20000 + fellows) / (2 * fellows)) / 100.0 AS retention_pct FROM n
