-- Per centre and week: the latest report's attendance per session against the centre's enrolled fellows.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1 AND fellow_id IS NOT NULL
),
en AS (SELECT alc_code, COUNT(*) AS enrolled FROM kept WHERE alc_code IS NOT NULL GROUP BY alc_code),
v AS (SELECT * FROM alc_weekly_log WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99),
cnt AS (SELECT alc_code, week_number, COUNT(*) AS reports FROM v GROUP BY alc_code, week_number),
lat AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY alc_code, week_number
                                 ORDER BY ingest_seq DESC NULLS LAST, fellows_present DESC NULLS LAST,
                                          sessions_held DESC NULLS LAST) AS rn
    FROM v
  ) WHERE rn = 1
),
j AS (
  SELECT c.alc_code, c.week_number, c.reports, l.fellows_present AS p, l.sessions_held AS s,
         COALESCE(en.enrolled, 0) AS e, CAST(l.sessions_held AS BIGINT) * en.enrolled AS se
  FROM cnt c JOIN lat l ON l.alc_code = c.alc_code AND l.week_number = c.week_number
  LEFT JOIN en ON en.alc_code = c.alc_code
)
SELECT alc_code, week_number, reports, p AS fellows_present, s AS sessions_held,
       CASE WHEN s <> 0 THEN (CASE WHEN (p < 0) <> (s < 0) THEN -1.0 ELSE 1.0 END)
                             * CAST((200 * abs(CAST(p AS BIGINT)) + abs(s)) // (2 * abs(s)) AS DOUBLE) / 100 END
         AS present_per_session,
       e AS enrolled,
       CASE WHEN se <> 0 THEN (CASE WHEN (p < 0) <> (se < 0) THEN -1.0 ELSE 1.0 END)
                              * CAST((200 * abs(100 * CAST(p AS BIGINT)) + abs(se)) // (2 * abs(se)) AS DOUBLE) / 100 END
         AS attendance_pct
FROM j
