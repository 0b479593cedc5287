-- Rows, null and non-standard centre codes and distinct centres per table.
SELECT 'fellows_cohort' AS table_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE alc_code IS NULL) AS missing_alc_code,
       COUNT(*) FILTER (WHERE alc_code IS NOT NULL AND NOT regexp_full_match(alc_code, 'ALC-[0-9]{6}')) AS nonstandard_alc_code,
       COUNT(DISTINCT alc_code) AS centres
FROM fellows_cohort
UNION ALL
SELECT 'alc_weekly_log' AS table_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE alc_code IS NULL) AS missing_alc_code,
       COUNT(*) FILTER (WHERE alc_code IS NOT NULL AND NOT regexp_full_match(alc_code, 'ALC-[0-9]{6}')) AS nonstandard_alc_code,
       COUNT(DISTINCT alc_code) AS centres
FROM alc_weekly_log
UNION ALL
SELECT 'employer_engagement' AS table_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE alc_code IS NULL) AS missing_alc_code,
       COUNT(*) FILTER (WHERE alc_code IS NOT NULL AND NOT regexp_full_match(alc_code, 'ALC-[0-9]{6}')) AS nonstandard_alc_code,
       COUNT(DISTINCT alc_code) AS centres
FROM employer_engagement
