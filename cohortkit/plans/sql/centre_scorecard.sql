-- One row per centre: outcomes, zone, attendance, respondents and engagement.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS d FROM fellows_cohort
), kept_all AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fellow_id ORDER BY d ASC NULLS FIRST, ingest_seq) AS rn FROM r
  ) WHERE rn = 1
), kept AS (
  SELECT * FROM kept_all WHERE fellow_id IS NOT NULL
), vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
), zl AS (
  SELECT alc_code, geopolitical_zone FROM (
    SELECT alc_code, geopolitical_zone,
           ROW_NUMBER() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) AS zrn
    FROM vlog
  ) WHERE zrn = 1
), eng AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY employer_name, sector, state, geopolitical_zone, engagement_type, engagement_date, alc_code, fellows_referred ORDER BY ingest_seq) AS drn
    FROM employer_engagement
  ) WHERE drn = 1
),
resp AS (SELECT DISTINCT fellow_id FROM reflection_survey WHERE fellow_id IS NOT NULL),
o AS (
  SELECT k.alc_code, COUNT(*) AS enrolled,
         COUNT(*) FILTER (WHERE k.completion_status = 'complete') AS completed,
         COUNT(*) FILTER (WHERE k.certification_status = 'certified') AS certified,
         COUNT(resp.fellow_id) AS respondents
  FROM kept k LEFT JOIN resp ON resp.fellow_id = k.fellow_id
  WHERE k.alc_code IS NOT NULL GROUP BY k.alc_code
), att AS (
  SELECT alc_code, COUNT(DISTINCT week_number) AS weeks_reported, SUM(fellows_present) AS present
  FROM vlog GROUP BY alc_code
), e AS (
  SELECT alc_code, COUNT(*) AS engagements, SUM(fellows_referred) AS referred
  FROM eng WHERE alc_code IS NOT NULL GROUP BY alc_code
)
SELECT o.alc_code, zl.geopolitical_zone, o.enrolled, o.completed, o.certified,
       CASE WHEN (o.enrolled) <> 0 THEN CAST((20000 * (o.completed) + (o.enrolled)) // (2 * (o.enrolled)) AS DOUBLE) / 100 END AS completion_rate_pct,
       CASE WHEN (o.enrolled) <> 0 THEN CAST((20000 * (o.certified) + (o.enrolled)) // (2 * (o.enrolled)) AS DOUBLE) / 100 END AS certification_rate_pct,
       coalesce(att.weeks_reported, 0) AS weeks_reported,
       CAST(coalesce(att.present, 0) AS BIGINT) AS fellows_present,
       o.respondents, coalesce(e.engagements, 0) AS engagements,
       CAST(coalesce(e.referred, 0) AS BIGINT) AS fellows_referred
FROM o LEFT JOIN zl ON zl.alc_code = o.alc_code
       LEFT JOIN att ON att.alc_code = o.alc_code
       LEFT JOIN e ON e.alc_code = o.alc_code
