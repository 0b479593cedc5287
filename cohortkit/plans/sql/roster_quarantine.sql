-- Roster rows removed by the cleaner's first three steps, with the reason.
WITH v AS (SELECT * FROM fellows_cohort WHERE coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)),
g AS (
  SELECT ingest_seq, fellow_id,
         MIN(ingest_seq) OVER (PARTITION BY fellow_id, first_name, last_name, state, alc_code, cohort_number, track, enrollment_date, completion_status, certification_status, phone_number) AS gf,
         MIN(ingest_seq) OVER (PARTITION BY fellow_id) AS ff
  FROM v
)
SELECT ingest_seq, fellow_id, 'malformed_fellow_id' AS reason, CAST(NULL AS BIGINT) AS kept_ingest_seq
FROM fellows_cohort WHERE NOT coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false)
UNION ALL
SELECT ingest_seq, fellow_id,
       CASE WHEN ingest_seq <> gf THEN 'exact_duplicate_row' ELSE 'duplicate_fellow_id' END AS reason,
       CASE WHEN ingest_seq <> gf THEN gf ELSE ff END AS kept_ingest_seq
FROM g WHERE ingest_seq <> ff
