-- The cleaned roster as numbered CSV lines, header first, in load order.
WITH v AS (SELECT * FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)),
k AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY ingest_seq) AS rn FROM v) WHERE rn = 1),
c AS (SELECT ingest_seq, fellow_id, first_name, last_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, alc_code, cohort_number, track,
       CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS enrollment_date, completion_status, certification_status,
       CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone_number FROM k),
l AS (SELECT ingest_seq, concat_ws(',', CASE WHEN fellow_id IS NULL THEN '' WHEN regexp_matches(fellow_id, '[,"\r\n]') THEN '"' || replace(fellow_id, '"', '""') || '"' ELSE fellow_id END, CASE WHEN first_name IS NULL THEN '' WHEN regexp_matches(first_name, '[,"\r\n]') THEN '"' || replace(first_name, '"', '""') || '"' ELSE first_name END, CASE WHEN last_name IS NULL THEN '' WHEN regexp_matches(last_name, '[,"\r\n]') THEN '"' || replace(last_name, '"', '""') || '"' ELSE last_name END, CASE WHEN state IS NULL THEN '' WHEN regexp_matches(state, '[,"\r\n]') THEN '"' || replace(state, '"', '""') || '"' ELSE state END, CASE WHEN alc_code IS NULL THEN '' WHEN regexp_matches(alc_code, '[,"\r\n]') THEN '"' || replace(alc_code, '"', '""') || '"' ELSE alc_code END, CASE WHEN CAST(cohort_number AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(cohort_number AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(cohort_number AS VARCHAR), '"', '""') || '"' ELSE CAST(cohort_number AS VARCHAR) END, CASE WHEN track IS NULL THEN '' WHEN regexp_matches(track, '[,"\r\n]') THEN '"' || replace(track, '"', '""') || '"' ELSE track END, CASE WHEN strftime(enrollment_date, '%Y-%m-%d') IS NULL THEN '' WHEN regexp_matches(strftime(enrollment_date, '%Y-%m-%d'), '[,"\r\n]') THEN '"' || replace(strftime(enrollment_date, '%Y-%m-%d'), '"', '""') || '"' ELSE strftime(enrollment_date, '%Y-%m-%d') END, CASE WHEN completion_status IS NULL THEN '' WHEN regexp_matches(completion_status, '[,"\r\n]') THEN '"' || replace(completion_status, '"', '""') || '"' ELSE completion_status END, CASE WHEN certification_status IS NULL THEN '' WHEN regexp_matches(certification_status, '[,"\r\n]') THEN '"' || replace(certification_status, '"', '""') || '"' ELSE certification_status END, CASE WHEN phone_number IS NULL THEN '' WHEN regexp_matches(phone_number, '[,"\r\n]') THEN '"' || replace(phone_number, '"', '""') || '"' ELSE phone_number END) AS line FROM c)
SELECT CAST(1 AS BIGINT) AS line_no,
       'fellow_id,first_name,last_name,state,alc_code,cohort_number,track,enrollment_date,completion_status,certification_status,phone_number' AS line
UNION ALL
SELECT CAST(1 + ROW_NUMBER() OVER (ORDER BY ingest_seq) AS BIGINT) AS line_no, line FROM l
