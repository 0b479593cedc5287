-- The roster cleaner's counts in one row.
WITH v AS (SELECT * FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)),
k AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY ingest_seq) AS rn FROM v) WHERE rn = 1),
c AS (SELECT ingest_seq, fellow_id, first_name, last_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, alc_code, cohort_number, track,
       CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS enrollment_date, completion_status, certification_status,
       CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone_number FROM k),
n AS (
  SELECT (SELECT COUNT(*) FROM fellows_cohort) AS rows_in,
         (SELECT COUNT(*) FROM c) AS rows_out,
         (SELECT COUNT(*) FROM fellows_cohort WHERE NOT coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)) AS malformed_fellow_id,
         (SELECT COUNT(*) FROM v) AS valid_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT fellow_id, first_name, last_name, state, alc_code, cohort_number, track, enrollment_date, completion_status, certification_status, phone_number FROM v)) AS distinct_rows
)
SELECT rows_in, rows_out, rows_in - rows_out AS rows_dropped, malformed_fellow_id,
       valid_rows - distinct_rows AS exact_duplicate_rows, distinct_rows - rows_out AS duplicate_fellow_id,
       (SELECT COUNT(DISTINCT state) FROM k) AS states_before,
       (SELECT COUNT(DISTINCT state) FROM c) AS states_after,
       (SELECT COUNT(*) FROM c WHERE alc_code IS NULL) AS missing_alc_code,
       (SELECT COUNT(*) FROM c WHERE enrollment_date IS NULL) AS unparseable_enrollment_date,
       (SELECT COUNT(*) FROM c WHERE phone_number = '') AS unrecognisable_phone,
       (SELECT coalesce(list(ingest_seq ORDER BY ingest_seq), []) FROM (
          SELECT ingest_seq FROM fellows_cohort WHERE NOT coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false) ORDER BY ingest_seq LIMIT 5
       )) AS first_rejected,
       'SUCCESS' AS status
FROM n
