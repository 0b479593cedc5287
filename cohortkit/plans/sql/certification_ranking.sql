-- Certification rate by state and track, ranked within the state and overall.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(enrollment_date AS DATE) END AS d
  FROM fellows_cohort
), kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), g AS (
  SELECT upper(trim(state, ' ')) AS state, track, COUNT(*) AS total_enrolled,
         COUNT(*) FILTER (WHERE certification_status = 'certified') AS total_certified
  FROM kept GROUP BY 1, 2 HAVING COUNT(*) >= 2
), p AS (
  SELECT *, CAST((20000 * total_certified + total_enrolled) // (2 * total_enrolled) AS DOUBLE) / 100
              AS certification_rate_pct
  FROM g
)
SELECT *,
       CAST(RANK() OVER (PARTITION BY state ORDER BY certification_rate_pct DESC) AS INTEGER) AS rank_within_state,
       CAST(RANK() OVER (ORDER BY certification_rate_pct DESC) AS INTEGER) AS overall_rank
FROM p
