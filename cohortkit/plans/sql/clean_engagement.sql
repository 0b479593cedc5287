-- Engagements without exact repeats, state normalised, dates parsed.
WITH eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
)
SELECT ingest_seq, employer_name, sector, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, geopolitical_zone, engagement_type,
       CASE WHEN regexp_full_match(engagement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(engagement_date AS DATE) END AS engagement_date, alc_code, fellows_referred
FROM eng
