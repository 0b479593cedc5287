-- The earliest response per fellow and week, with the group size.
WITH fr AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id, week
                                 ORDER BY response_timestamp ASC NULLS FIRST, ingest_seq) AS frn,
           COUNT(*) OVER (PARTITION BY fellow_id, week) AS fcount
    FROM reflection_survey WHERE fellow_id IS NOT NULL
  ) WHERE frn = 1
)
SELECT fellow_id, week, ingest_seq, response_timestamp, survey_score, fcount AS responses FROM fr
