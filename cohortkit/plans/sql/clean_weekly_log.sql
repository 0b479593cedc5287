-- Weekly log without out-of-range weeks or exact repeats, state normalised.
SELECT ingest_seq, alc_code, week_number, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS state, geopolitical_zone, fellows_present,
       sessions_held, facilitator_name, data_quality_flag
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY alc_code, week_number, state, geopolitical_zone, fellows_present, sessions_held, facilitator_name, data_quality_flag ORDER BY ingest_seq) AS rn
  FROM alc_weekly_log WHERE week_number BETWEEN 1 AND 12
) WHERE rn = 1
