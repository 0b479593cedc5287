-- Fellows whose standardised phone or e-mail differs between survey responses.
WITH s AS (
  SELECT fellow_id, nullif(CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END, '') AS phone, nullif(lower(regexp_replace(email, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS em
  FROM reflection_survey WHERE fellow_id IS NOT NULL
), g AS (
  SELECT fellow_id, COUNT(*) AS responses, COUNT(DISTINCT phone) AS phones, COUNT(DISTINCT em) AS emails
  FROM s GROUP BY fellow_id
)
SELECT * FROM g WHERE phones > 1 OR emails > 1
