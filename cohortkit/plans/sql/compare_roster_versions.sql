-- Values in which the roster cleaned by first loaded row differs from the one cleaned by earliest enrolment.
WITH o AS (
WITH v AS (SELECT * FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)),
k AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY ingest_seq) AS rn FROM v) WHERE rn = 1)
SELECT ingest_seq, fellow_id, first_name, last_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, alc_code, cohort_number, track,
       CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS enrollment_date, completion_status, certification_status,
       CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone_number
FROM k
), n AS (
WITH v AS (SELECT * FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)),
r AS (SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM v),
k AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
)
SELECT ingest_seq, fellow_id, first_name, last_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, alc_code, cohort_number, track,
       CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS enrollment_date, completion_status, certification_status,
       CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone_number
FROM k
), pairs AS (
SELECT fellow_id, 'first_name' AS column_name, CAST(o.first_name AS VARCHAR) AS old_value, CAST(n.first_name AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'last_name' AS column_name, CAST(o.last_name AS VARCHAR) AS old_value, CAST(n.last_name AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'state' AS column_name, CAST(o.state AS VARCHAR) AS old_value, CAST(n.state AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'alc_code' AS column_name, CAST(o.alc_code AS VARCHAR) AS old_value, CAST(n.alc_code AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'cohort_number' AS column_name, CAST(o.cohort_number AS VARCHAR) AS old_value, CAST(n.cohort_number AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'track' AS column_name, CAST(o.track AS VARCHAR) AS old_value, CAST(n.track AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'enrollment_date' AS column_name, CAST(o.enrollment_date AS VARCHAR) AS old_value, CAST(n.enrollment_date AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'completion_status' AS column_name, CAST(o.completion_status AS VARCHAR) AS old_value, CAST(n.completion_status AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'certification_status' AS column_name, CAST(o.certification_status AS VARCHAR) AS old_value, CAST(n.certification_status AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
UNION ALL
SELECT fellow_id, 'phone_number' AS column_name, CAST(o.phone_number AS VARCHAR) AS old_value, CAST(n.phone_number AS VARCHAR) AS new_value FROM o JOIN n USING (fellow_id)
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
