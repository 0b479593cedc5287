-- Rostered fellows silent for the last three or more survey weeks, or who never responded.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(enrollment_date AS DATE) END AS d
  FROM fellows_cohort
), kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1 AND fellow_id IS NOT NULL
), m AS (SELECT MAX(week) AS m FROM reflection_survey),
s AS (
  SELECT fellow_id, MAX(week) AS last_week FROM reflection_survey
  WHERE fellow_id IS NOT NULL GROUP BY fellow_id
)
SELECT k.fellow_id, k.alc_code, k.track, CAST(s.last_week AS INTEGER) AS last_recorded_week,
       CAST(CASE WHEN s.fellow_id IS NULL THEN m.m ELSE m.m - s.last_week END AS INTEGER) AS weeks_absent
FROM kept k CROSS JOIN m LEFT JOIN s ON s.fellow_id = k.fellow_id
WHERE s.fellow_id IS NULL OR (s.last_week IS NOT NULL AND m.m - s.last_week >= 3)
