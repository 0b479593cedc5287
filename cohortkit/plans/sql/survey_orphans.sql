-- Survey ids that are not on the roster, with response counts.
SELECT fellow_id, COUNT(*) AS responses, COUNT(DISTINCT week) AS weeks,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM reflection_survey s
WHERE fellow_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fellows_cohort f WHERE f.fellow_id = s.fellow_id)
GROUP BY fellow_id
