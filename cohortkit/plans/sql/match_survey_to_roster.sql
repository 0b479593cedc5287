-- The rostered fellow of every survey response, by id, by tidied id, or by a phone number that one fellow has.
WITH phones AS (
SELECT 'fellows_cohort' AS source, ingest_seq, phone_number AS phone_raw, CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone
FROM fellows_cohort
UNION ALL
SELECT 'reflection_survey' AS source, ingest_seq, phone_number AS phone_raw, CASE WHEN phone_number IS NULL THEN '' WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '234[0-9]{10}') THEN regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '\+234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00234[0-9]{10}') THEN substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '00[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 3) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '0[789][0-9]{9}') THEN '234' || substr(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), 2) WHEN regexp_full_match(regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g'), '[789][0-9]{9}') THEN '234' || regexp_replace(phone_number, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g') ELSE '' END AS phone
FROM reflection_survey
), ids AS (
  SELECT DISTINCT fellow_id FROM fellows_cohort WHERE regexp_full_match(fellow_id, 'FLW-[0-9]{8}')
), owners AS (
  SELECT p.phone, min(f.fellow_id) AS owner FROM phones p JOIN fellows_cohort f USING (ingest_seq) JOIN ids USING (fellow_id)
  WHERE p.source = 'fellows_cohort' AND p.phone <> '' GROUP BY p.phone HAVING COUNT(DISTINCT f.fellow_id) = 1
), s AS (
  SELECT ingest_seq, fellow_id, upper(regexp_replace(fellow_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tidy
  FROM reflection_survey
)
SELECT s.ingest_seq, s.fellow_id, coalesce(e.fellow_id, t.fellow_id, o.owner) AS matched_fellow_id,
       CASE WHEN e.fellow_id IS NOT NULL THEN 'exact' WHEN t.fellow_id IS NOT NULL THEN 'normalised'
            WHEN o.owner IS NOT NULL THEN 'phone' ELSE 'none' END AS method
FROM s LEFT JOIN ids e ON e.fellow_id = s.fellow_id LEFT JOIN ids t ON t.fellow_id = s.tidy
LEFT JOIN phones p ON p.source = 'reflection_survey' AND p.ingest_seq = s.ingest_seq LEFT JOIN owners o ON o.phone = p.phone
