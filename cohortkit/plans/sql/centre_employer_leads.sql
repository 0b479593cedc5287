-- Reporting centres no engagement row names, each with the three employers referring the most fellows in its zone.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
), zl AS (
  SELECT alc_code, geopolitical_zone FROM (
    SELECT alc_code, geopolitical_zone,
           ROW_NUMBER() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) AS zrn
    FROM vlog
  ) WHERE zrn = 1
),
p AS (
  SELECT alc_code, CAST(coalesce(SUM(fellows_present), 0) AS BIGINT) AS fellows_present
  FROM vlog GROUP BY alc_code
),
c AS (
  SELECT p.alc_code, zl.geopolitical_zone, p.fellows_present
  FROM p LEFT JOIN zl ON zl.alc_code = p.alc_code
  WHERE NOT EXISTS (SELECT 1 FROM employer_engagement e WHERE e.alc_code = p.alc_code)
),
eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
),
ze AS (
  SELECT geopolitical_zone,
         upper(regexp_replace(employer_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS employer,
         CAST(coalesce(SUM(fellows_referred), 0) AS BIGINT) AS fellows_referred, COUNT(*) AS engagements
  FROM eng WHERE employer_name IS NOT NULL AND geopolitical_zone IS NOT NULL GROUP BY 1, 2
),
leads AS (
  SELECT * FROM (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY geopolitical_zone ORDER BY fellows_referred DESC, employer) AS INTEGER) AS lead_rank
    FROM ze
  ) WHERE lead_rank <= 3
)
SELECT c.alc_code, c.geopolitical_zone, c.fellows_present AS centre_fellows_present,
       l.lead_rank, l.employer, l.fellows_referred, l.engagements
FROM c LEFT JOIN leads l ON l.geopolitical_zone = c.geopolitical_zone
