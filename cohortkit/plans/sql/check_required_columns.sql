-- Required columns missing from, and extra columns in, files named after a table.
WITH f AS (
  SELECT file_id, file_name, content,
         split_part(content, chr(10), 1) AS l1, split_part(content, chr(10), 2) AS l2
  FROM landed_files
), h AS (
  SELECT *, CASE WHEN content = '' THEN NULL
                 WHEN len(list_filter(string_split(l1, ','), lambda x: x <> '')) <= 1 THEN 2
                 ELSE 1 END AS header_line
  FROM f
), hf AS (
  SELECT *, CASE header_line WHEN 1 THEN string_split(l1, ',') WHEN 2 THEN string_split(l2, ',') END AS hdr
  FROM h
),
e AS (SELECT *, CASE WHEN starts_with(file_name, 'fellows_cohort_') THEN 'fellows_cohort' WHEN starts_with(file_name, 'reflection_survey_') THEN 'reflection_survey' WHEN starts_with(file_name, 'alc_weekly_log_') THEN 'alc_weekly_log' WHEN starts_with(file_name, 'employer_engagement_') THEN 'employer_engagement' END AS expected_kind, coalesce(hdr, []) AS cols FROM hf),
m AS (
  SELECT file_id, expected_kind, content,
         list_sort(list_distinct(list_filter(CASE expected_kind WHEN 'fellows_cohort' THEN ['fellow_id', 'state', 'alc_code', 'cohort_number', 'track', 'enrollment_date', 'completion_status', 'certification_status'] WHEN 'reflection_survey' THEN ['fellow_id', 'week', 'response_timestamp', 'survey_score', 'phone_number', 'email'] WHEN 'alc_weekly_log' THEN ['alc_code', 'week_number', 'state', 'geopolitical_zone', 'fellows_present', 'sessions_held', 'facilitator_name', 'data_quality_flag'] WHEN 'employer_engagement' THEN ['employer_name', 'sector', 'state', 'geopolitical_zone', 'engagement_type', 'engagement_date', 'alc_code', 'fellows_referred'] END, lambda c: NOT list_contains(cols, c)))) AS missing_columns,
         list_sort(list_distinct(list_filter(cols, lambda c: NOT list_contains(CASE expected_kind WHEN 'fellows_cohort' THEN ['fellow_id', 'state', 'alc_code', 'cohort_number', 'track', 'enrollment_date', 'completion_status', 'certification_status', 'first_name', 'last_name', 'phone_number'] WHEN 'reflection_survey' THEN ['fellow_id', 'week', 'response_timestamp', 'survey_score', 'phone_number', 'email'] WHEN 'alc_weekly_log' THEN ['alc_code', 'week_number', 'state', 'geopolitical_zone', 'fellows_present', 'sessions_held', 'facilitator_name', 'data_quality_flag'] WHEN 'employer_engagement' THEN ['employer_name', 'sector', 'state', 'geopolitical_zone', 'engagement_type', 'engagement_date', 'alc_code', 'fellows_referred'] END, c)))) AS extra_columns
  FROM e WHERE expected_kind IS NOT NULL
)
SELECT file_id, expected_kind, missing_columns, extra_columns,
       len(missing_columns) = 0 AND content <> '' AS ok
FROM m
