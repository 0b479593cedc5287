-- Row count and the sum of per-row MD5 prefixes for three tables.
SELECT 'fellows_cohort' AS table_name, COUNT(*) AS row_count,
       CAST(coalesce(SUM(CAST(('0x' || substr(md5(concat_ws(chr(31), coalesce(CAST(ingest_seq AS VARCHAR), '\N'), coalesce(CAST(fellow_id AS VARCHAR), '\N'), coalesce(CAST(first_name AS VARCHAR), '\N'), coalesce(CAST(last_name AS VARCHAR), '\N'), coalesce(CAST(state AS VARCHAR), '\N'), coalesce(CAST(alc_code AS VARCHAR), '\N'), coalesce(CAST(cohort_number AS VARCHAR), '\N'), coalesce(CAST(track AS VARCHAR), '\N'), coalesce(CAST(enrollment_date AS VARCHAR), '\N'), coalesce(CAST(completion_status AS VARCHAR), '\N'), coalesce(CAST(certification_status AS VARCHAR), '\N'), coalesce(CAST(phone_number AS VARCHAR), '\N'))), 1, 15)) AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS digest
FROM fellows_cohort
UNION ALL
SELECT 'alc_weekly_log' AS table_name, COUNT(*) AS row_count,
       CAST(coalesce(SUM(CAST(('0x' || substr(md5(concat_ws(chr(31), coalesce(CAST(ingest_seq AS VARCHAR), '\N'), coalesce(CAST(alc_code AS VARCHAR), '\N'), coalesce(CAST(week_number AS VARCHAR), '\N'), coalesce(CAST(state AS VARCHAR), '\N'), coalesce(CAST(geopolitical_zone AS VARCHAR), '\N'), coalesce(CAST(fellows_present AS VARCHAR), '\N'), coalesce(CAST(sessions_held AS VARCHAR), '\N'), coalesce(CAST(facilitator_name AS VARCHAR), '\N'), coalesce(CAST(data_quality_flag AS VARCHAR), '\N'))), 1, 15)) AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS digest
FROM alc_weekly_log
UNION ALL
SELECT 'employer_engagement' AS table_name, COUNT(*) AS row_count,
       CAST(coalesce(SUM(CAST(('0x' || substr(md5(concat_ws(chr(31), coalesce(CAST(ingest_seq AS VARCHAR), '\N'), coalesce(CAST(employer_name AS VARCHAR), '\N'), coalesce(CAST(sector AS VARCHAR), '\N'), coalesce(CAST(state AS VARCHAR), '\N'), coalesce(CAST(geopolitical_zone AS VARCHAR), '\N'), coalesce(CAST(engagement_type AS VARCHAR), '\N'), coalesce(CAST(engagement_date AS VARCHAR), '\N'), coalesce(CAST(alc_code AS VARCHAR), '\N'), coalesce(CAST(fellows_referred AS VARCHAR), '\N'))), 1, 15)) AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS digest
FROM employer_engagement
