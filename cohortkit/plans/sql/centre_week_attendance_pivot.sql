-- Centre-by-week grid of summed attendance for weeks 1 to 12.
WITH vlog AS (
  SELECT * FROM alc_weekly_log
  WHERE alc_code IS NOT NULL AND week_number IS NOT NULL AND week_number <> 99
)
SELECT alc_code,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 1) AS BIGINT) AS week_01,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 2) AS BIGINT) AS week_02,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 3) AS BIGINT) AS week_03,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 4) AS BIGINT) AS week_04,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 5) AS BIGINT) AS week_05,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 6) AS BIGINT) AS week_06,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 7) AS BIGINT) AS week_07,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 8) AS BIGINT) AS week_08,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 9) AS BIGINT) AS week_09,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 10) AS BIGINT) AS week_10,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 11) AS BIGINT) AS week_11,
       CAST(SUM(fellows_present) FILTER (WHERE week_number = 12) AS BIGINT) AS week_12
FROM vlog WHERE week_number BETWEEN 1 AND 12 GROUP BY alc_code
