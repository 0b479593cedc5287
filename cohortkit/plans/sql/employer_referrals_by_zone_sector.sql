-- Engagements, employers, referrals and placements by zone and sector.
WITH eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
)
SELECT geopolitical_zone, sector, COUNT(*) AS engagements,
       COUNT(DISTINCT upper(regexp_replace(employer_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS employers,
       CAST(coalesce(SUM(fellows_referred), 0) AS BIGINT) AS fellows_referred,
       COUNT(*) FILTER (WHERE engagement_type = 'placement') AS placements
FROM eng GROUP BY geopolitical_zone, sector
