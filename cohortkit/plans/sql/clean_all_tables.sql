-- What the four cleaners remove and find, one row for each table.
WITH r AS (
WITH v AS (SELECT * FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)),
k AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY ingest_seq) AS rn FROM v) WHERE rn = 1)
SELECT ingest_seq, fellow_id, first_name, last_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, alc_code, cohort_number, track,
       CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS enrollment_date, completion_status, certification_status,
       CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone_number
FROM k
), s AS (
SELECT ingest_seq, fellow_id, week, response_timestamp, survey_score, CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone_number,
       email, received_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id, week, response_timestamp, survey_score, phone_number, email
                               ORDER BY ingest_seq) AS rn
  FROM reflection_survey
) WHERE rn = 1
), l AS (
SELECT ingest_seq, alc_code, week_number, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, geopolitical_zone, fellows_present,
       sessions_held, facilitator_name, data_quality_flag
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY alc_code, week_number, state, geopolitical_zone, fellows_present, sessions_held, facilitator_name, data_quality_flag ORDER BY ingest_seq) AS rn
  FROM alc_weekly_log WHERE week_number BETWEEN 1 AND 12
) WHERE rn = 1
), e AS (
WITH eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
)
SELECT ingest_seq, employer_name, sector, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, geopolitical_zone, engagement_type,
       CASE WHEN regexp_full_match(engagement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(engagement_date AS DATE) END AS engagement_date, alc_code, fellows_referred
FROM eng
), n AS (
SELECT 'fellows_cohort' AS table_name, (SELECT COUNT(*) FROM fellows_cohort) AS rows_in, COUNT(*) AS rows_out, (SELECT COUNT(*) FROM fellows_cohort WHERE NOT coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)) AS rejected_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT fellow_id, first_name, last_name, state, alc_code, cohort_number, track, enrollment_date, completion_status, certification_status, phone_number FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false))) - COUNT(*) AS duplicate_fellow_id,
       COUNT(*) FILTER (alc_code IS NULL) AS missing_alc_code, COUNT(*) FILTER (enrollment_date IS NULL) AS unparseable_date,
       COUNT(*) FILTER (phone_number = '') AS unrecognisable_phone FROM r
UNION ALL
SELECT 'reflection_survey' AS table_name, (SELECT COUNT(*) FROM reflection_survey) AS rows_in, COUNT(*) AS rows_out, NULL AS rejected_rows, NULL AS duplicate_fellow_id,
       NULL AS missing_alc_code, NULL AS unparseable_date,
       COUNT(*) FILTER (phone_number = '') AS unrecognisable_phone FROM s
UNION ALL
SELECT 'alc_weekly_log' AS table_name, (SELECT COUNT(*) FROM alc_weekly_log) AS rows_in, COUNT(*) AS rows_out, (SELECT COUNT(*) FROM alc_weekly_log WHERE NOT coalesce(week_number BETWEEN 1 AND 12, false)) AS rejected_rows, NULL AS duplicate_fellow_id,
       COUNT(*) FILTER (alc_code IS NULL) AS missing_alc_code, NULL AS unparseable_date,
       NULL AS unrecognisable_phone FROM l
UNION ALL
SELECT 'employer_engagement' AS table_name, (SELECT COUNT(*) FROM employer_engagement) AS rows_in, COUNT(*) AS rows_out, NULL AS rejected_rows, NULL AS duplicate_fellow_id,
       COUNT(*) FILTER (alc_code IS NULL) AS missing_alc_code, COUNT(*) FILTER (engagement_date IS NULL) AS unparseable_date,
       NULL AS unrecognisable_phone FROM e
)
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_dropped, rejected_rows,
       rows_in - rows_out - coalesce(rejected_rows, 0) - coalesce(duplicate_fellow_id, 0) AS exact_duplicate_rows, duplicate_fellow_id,
       missing_alc_code, unparseable_date, unrecognisable_phone, 'SUCCESS' AS status
FROM n
