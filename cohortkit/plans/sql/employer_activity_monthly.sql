-- Employer activity per month and engagement type.
WITH eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
),
d AS (SELECT *, CASE WHEN regexp_full_match(engagement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(engagement_date AS DATE) END AS dd FROM eng)
SELECT CAST(date_trunc('month', dd) AS DATE) AS month, engagement_type, COUNT(*) AS engagements,
       COUNT(DISTINCT upper(regexp_replace(employer_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS employers, COUNT(DISTINCT alc_code) AS centres,
       CAST(coalesce(SUM(fellows_referred), 0) AS BIGINT) AS fellows_referred
FROM d WHERE dd IS NOT NULL GROUP BY 1, 2
