-- Centres, reports, weeks, sessions and attendance per facilitator.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
),
f AS (SELECT regexp_replace(facilitator_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS facilitator, * FROM vlog)
SELECT facilitator, COUNT(DISTINCT alc_code) AS centres, COUNT(*) AS reports, COUNT(DISTINCT week_number) AS weeks,
       CAST(coalesce(SUM(sessions_held), 0) AS BIGINT) AS sessions,
       CAST(coalesce(SUM(fellows_present), 0) AS BIGINT) AS fellows_present
FROM f WHERE facilitator IS NOT NULL AND facilitator <> '' GROUP BY facilitator
