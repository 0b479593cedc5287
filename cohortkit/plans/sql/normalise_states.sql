-- Raw state spellings with their normalised form and row counts.
WITH s AS (
  SELECT state FROM fellows_cohort UNION ALL SELECT state FROM alc_weekly_log
  UNION ALL SELECT state FROM employer_engagement
)
SELECT state AS raw_state, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, COUNT(*) AS rows
FROM s WHERE state IS NOT NULL GROUP BY s.state
