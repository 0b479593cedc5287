-- The table each landed file holds, judged from its header line.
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
)
SELECT file_id, CASE WHEN list_has_all(hdr, ['fellow_id', 'state', 'alc_code', 'cohort_number', 'track', 'enrollment_date', 'completion_status', 'certification_status']) THEN 'fellows_cohort' WHEN list_has_all(hdr, ['fellow_id', 'week', 'response_timestamp', 'survey_score', 'phone_number', 'email']) THEN 'reflection_survey' WHEN list_has_all(hdr, ['alc_code', 'week_number', 'state', 'geopolitical_zone', 'fellows_present', 'sessions_held', 'facilitator_name', 'data_quality_flag']) THEN 'alc_weekly_log' WHEN list_has_all(hdr, ['employer_name', 'sector', 'state', 'geopolitical_zone', 'engagement_type', 'engagement_date', 'alc_code', 'fellows_referred']) THEN 'employer_engagement' END AS kind, CAST(header_line AS INTEGER) AS header_line,
       coalesce(header_line = 2, false) AS has_title
FROM hf
