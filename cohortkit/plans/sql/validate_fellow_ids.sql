-- Each roster row's id flagged valid when it is FLW- plus eight digits.
SELECT ingest_seq, fellow_id, coalesce(regexp_full_match(fellow_id, 'FLW-[0-9]{8}'), false) AS valid FROM fellows_cohort
