-- Share of valid rostered ids answering in each week 1..latest.
WITH ids AS (SELECT DISTINCT fellow_id FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)),
m AS (SELECT MAX(week) AS m FROM reflection_survey),
wk AS (SELECT CAST(w AS INTEGER) AS week FROM m, range(1, m.m + 1) t(w)),
rs AS (
  SELECT s.week, COUNT(DISTINCT s.fellow_id) AS respondents
  FROM reflection_survey s JOIN ids ON ids.fellow_id = s.fellow_id GROUP BY s.week
), tot AS (SELECT week, COUNT(*) AS responses FROM reflection_survey GROUP BY week),
n AS (SELECT COUNT(*) AS n FROM ids)
SELECT wk.week, coalesce(rs.respondents, 0) AS respondents, n.n AS roster_size,
       CASE WHEN (n.n) <> 0 THEN CAST((20000 * (coalesce(rs.respondents, 0)) + (n.n)) // (2 * (n.n)) AS DOUBLE) / 100 END AS response_rate_pct,
       coalesce(tot.responses, 0) AS responses
FROM wk CROSS JOIN n LEFT JOIN rs ON rs.week = wk.week LEFT JOIN tot ON tot.week = wk.week
