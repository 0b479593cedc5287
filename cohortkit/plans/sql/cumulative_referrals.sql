-- Running total of fellows referred per employer over engagement dates.
WITH eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
),
d AS (
  SELECT upper(regexp_replace(employer_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS employer, CASE WHEN regexp_full_match(engagement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(engagement_date AS DATE) END AS engagement_date, fellows_referred
  FROM eng WHERE employer_name IS NOT NULL
), p AS (
  SELECT employer, engagement_date, CAST(coalesce(SUM(fellows_referred), 0) AS BIGINT) AS day_referred,
         COUNT(*) AS engagements
  FROM d WHERE engagement_date IS NOT NULL GROUP BY employer, engagement_date
)
SELECT *, CAST(SUM(day_referred) OVER (PARTITION BY employer ORDER BY engagement_date
                                        ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_referred
FROM p
