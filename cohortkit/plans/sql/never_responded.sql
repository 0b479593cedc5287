-- Rostered fellow ids with no survey row.
SELECT DISTINCT f.fellow_id FROM fellows_cohort f
WHERE f.fellow_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reflection_survey s WHERE s.fellow_id = f.fellow_id)
