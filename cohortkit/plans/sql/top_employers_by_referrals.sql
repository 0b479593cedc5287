-- The ten employers with the most fellows referred.
WITH eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
),
e AS (
  SELECT upper(regexp_replace(employer_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS employer, CAST(coalesce(SUM(fellows_referred), 0) AS BIGINT) AS fellows_referred,
         COUNT(*) AS engagements, COUNT(DISTINCT alc_code) AS centres, COUNT(DISTINCT sector) AS sectors
  FROM eng WHERE employer_name IS NOT NULL GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fellows_referred DESC, employer) AS INTEGER) AS rank,
       employer, fellows_referred, engagements, centres, sectors
FROM e ORDER BY rank LIMIT 10
