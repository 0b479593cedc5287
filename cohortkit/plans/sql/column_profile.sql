-- Nulls, distinct values, empty strings and text lengths of every raw column.
SELECT 'fellows_cohort' AS table_name, 'ingest_seq' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(ingest_seq) AS nulls, COUNT(DISTINCT ingest_seq) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'fellow_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(fellow_id) AS nulls, COUNT(DISTINCT fellow_id) AS distinct_values, COUNT(*) FILTER (WHERE fellow_id = '') AS empty_strings, CAST(MIN(length(fellow_id)) AS INTEGER) AS min_length, CAST(MAX(length(fellow_id)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'first_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(first_name) AS nulls, COUNT(DISTINCT first_name) AS distinct_values, COUNT(*) FILTER (WHERE first_name = '') AS empty_strings, CAST(MIN(length(first_name)) AS INTEGER) AS min_length, CAST(MAX(length(first_name)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'last_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(last_name) AS nulls, COUNT(DISTINCT last_name) AS distinct_values, COUNT(*) FILTER (WHERE last_name = '') AS empty_strings, CAST(MIN(length(last_name)) AS INTEGER) AS min_length, CAST(MAX(length(last_name)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'state' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(state) AS nulls, COUNT(DISTINCT state) AS distinct_values, COUNT(*) FILTER (WHERE state = '') AS empty_strings, CAST(MIN(length(state)) AS INTEGER) AS min_length, CAST(MAX(length(state)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'alc_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(alc_code) AS nulls, COUNT(DISTINCT alc_code) AS distinct_values, COUNT(*) FILTER (WHERE alc_code = '') AS empty_strings, CAST(MIN(length(alc_code)) AS INTEGER) AS min_length, CAST(MAX(length(alc_code)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'cohort_number' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(cohort_number) AS nulls, COUNT(DISTINCT cohort_number) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'track' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(track) AS nulls, COUNT(DISTINCT track) AS distinct_values, COUNT(*) FILTER (WHERE track = '') AS empty_strings, CAST(MIN(length(track)) AS INTEGER) AS min_length, CAST(MAX(length(track)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'enrollment_date' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(enrollment_date) AS nulls, COUNT(DISTINCT enrollment_date) AS distinct_values, COUNT(*) FILTER (WHERE enrollment_date = '') AS empty_strings, CAST(MIN(length(enrollment_date)) AS INTEGER) AS min_length, CAST(MAX(length(enrollment_date)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'completion_status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(completion_status) AS nulls, COUNT(DISTINCT completion_status) AS distinct_values, COUNT(*) FILTER (WHERE completion_status = '') AS empty_strings, CAST(MIN(length(completion_status)) AS INTEGER) AS min_length, CAST(MAX(length(completion_status)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'certification_status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(certification_status) AS nulls, COUNT(DISTINCT certification_status) AS distinct_values, COUNT(*) FILTER (WHERE certification_status = '') AS empty_strings, CAST(MIN(length(certification_status)) AS INTEGER) AS min_length, CAST(MAX(length(certification_status)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'fellows_cohort' AS table_name, 'phone_number' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(phone_number) AS nulls, COUNT(DISTINCT phone_number) AS distinct_values, COUNT(*) FILTER (WHERE phone_number = '') AS empty_strings, CAST(MIN(length(phone_number)) AS INTEGER) AS min_length, CAST(MAX(length(phone_number)) AS INTEGER) AS max_length FROM fellows_cohort
UNION ALL
SELECT 'reflection_survey' AS table_name, 'ingest_seq' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(ingest_seq) AS nulls, COUNT(DISTINCT ingest_seq) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'reflection_survey' AS table_name, 'fellow_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(fellow_id) AS nulls, COUNT(DISTINCT fellow_id) AS distinct_values, COUNT(*) FILTER (WHERE fellow_id = '') AS empty_strings, CAST(MIN(length(fellow_id)) AS INTEGER) AS min_length, CAST(MAX(length(fellow_id)) AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'reflection_survey' AS table_name, 'week' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(week) AS nulls, COUNT(DISTINCT week) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'reflection_survey' AS table_name, 'response_timestamp' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(response_timestamp) AS nulls, COUNT(DISTINCT response_timestamp) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'reflection_survey' AS table_name, 'survey_score' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(survey_score) AS nulls, COUNT(DISTINCT survey_score) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'reflection_survey' AS table_name, 'phone_number' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(phone_number) AS nulls, COUNT(DISTINCT phone_number) AS distinct_values, COUNT(*) FILTER (WHERE phone_number = '') AS empty_strings, CAST(MIN(length(phone_number)) AS INTEGER) AS min_length, CAST(MAX(length(phone_number)) AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'reflection_survey' AS table_name, 'email' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(email) AS nulls, COUNT(DISTINCT email) AS distinct_values, COUNT(*) FILTER (WHERE email = '') AS empty_strings, CAST(MIN(length(email)) AS INTEGER) AS min_length, CAST(MAX(length(email)) AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'reflection_survey' AS table_name, 'received_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(received_at) AS nulls, COUNT(DISTINCT received_at) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM reflection_survey
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'ingest_seq' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(ingest_seq) AS nulls, COUNT(DISTINCT ingest_seq) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'alc_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(alc_code) AS nulls, COUNT(DISTINCT alc_code) AS distinct_values, COUNT(*) FILTER (WHERE alc_code = '') AS empty_strings, CAST(MIN(length(alc_code)) AS INTEGER) AS min_length, CAST(MAX(length(alc_code)) AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'week_number' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(week_number) AS nulls, COUNT(DISTINCT week_number) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'state' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(state) AS nulls, COUNT(DISTINCT state) AS distinct_values, COUNT(*) FILTER (WHERE state = '') AS empty_strings, CAST(MIN(length(state)) AS INTEGER) AS min_length, CAST(MAX(length(state)) AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'geopolitical_zone' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(geopolitical_zone) AS nulls, COUNT(DISTINCT geopolitical_zone) AS distinct_values, COUNT(*) FILTER (WHERE geopolitical_zone = '') AS empty_strings, CAST(MIN(length(geopolitical_zone)) AS INTEGER) AS min_length, CAST(MAX(length(geopolitical_zone)) AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'fellows_present' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(fellows_present) AS nulls, COUNT(DISTINCT fellows_present) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'sessions_held' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(sessions_held) AS nulls, COUNT(DISTINCT sessions_held) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'facilitator_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(facilitator_name) AS nulls, COUNT(DISTINCT facilitator_name) AS distinct_values, COUNT(*) FILTER (WHERE facilitator_name = '') AS empty_strings, CAST(MIN(length(facilitator_name)) AS INTEGER) AS min_length, CAST(MAX(length(facilitator_name)) AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'alc_weekly_log' AS table_name, 'data_quality_flag' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(data_quality_flag) AS nulls, COUNT(DISTINCT data_quality_flag) AS distinct_values, COUNT(*) FILTER (WHERE data_quality_flag = '') AS empty_strings, CAST(MIN(length(data_quality_flag)) AS INTEGER) AS min_length, CAST(MAX(length(data_quality_flag)) AS INTEGER) AS max_length FROM alc_weekly_log
UNION ALL
SELECT 'employer_engagement' AS table_name, 'ingest_seq' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(ingest_seq) AS nulls, COUNT(DISTINCT ingest_seq) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'employer_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(employer_name) AS nulls, COUNT(DISTINCT employer_name) AS distinct_values, COUNT(*) FILTER (WHERE employer_name = '') AS empty_strings, CAST(MIN(length(employer_name)) AS INTEGER) AS min_length, CAST(MAX(length(employer_name)) AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'sector' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(sector) AS nulls, COUNT(DISTINCT sector) AS distinct_values, COUNT(*) FILTER (WHERE sector = '') AS empty_strings, CAST(MIN(length(sector)) AS INTEGER) AS min_length, CAST(MAX(length(sector)) AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'state' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(state) AS nulls, COUNT(DISTINCT state) AS distinct_values, COUNT(*) FILTER (WHERE state = '') AS empty_strings, CAST(MIN(length(state)) AS INTEGER) AS min_length, CAST(MAX(length(state)) AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'geopolitical_zone' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(geopolitical_zone) AS nulls, COUNT(DISTINCT geopolitical_zone) AS distinct_values, COUNT(*) FILTER (WHERE geopolitical_zone = '') AS empty_strings, CAST(MIN(length(geopolitical_zone)) AS INTEGER) AS min_length, CAST(MAX(length(geopolitical_zone)) AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'engagement_type' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(engagement_type) AS nulls, COUNT(DISTINCT engagement_type) AS distinct_values, COUNT(*) FILTER (WHERE engagement_type = '') AS empty_strings, CAST(MIN(length(engagement_type)) AS INTEGER) AS min_length, CAST(MAX(length(engagement_type)) AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'engagement_date' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(engagement_date) AS nulls, COUNT(DISTINCT engagement_date) AS distinct_values, COUNT(*) FILTER (WHERE engagement_date = '') AS empty_strings, CAST(MIN(length(engagement_date)) AS INTEGER) AS min_length, CAST(MAX(length(engagement_date)) AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'alc_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(alc_code) AS nulls, COUNT(DISTINCT alc_code) AS distinct_values, COUNT(*) FILTER (WHERE alc_code = '') AS empty_strings, CAST(MIN(length(alc_code)) AS INTEGER) AS min_length, CAST(MAX(length(alc_code)) AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'employer_engagement' AS table_name, 'fellows_referred' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(fellows_referred) AS nulls, COUNT(DISTINCT fellows_referred) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM employer_engagement
UNION ALL
SELECT 'landed_files' AS table_name, 'file_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(file_id) AS nulls, COUNT(DISTINCT file_id) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM landed_files
UNION ALL
SELECT 'landed_files' AS table_name, 'file_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(file_name) AS nulls, COUNT(DISTINCT file_name) AS distinct_values, COUNT(*) FILTER (WHERE file_name = '') AS empty_strings, CAST(MIN(length(file_name)) AS INTEGER) AS min_length, CAST(MAX(length(file_name)) AS INTEGER) AS max_length FROM landed_files
UNION ALL
SELECT 'landed_files' AS table_name, 'arrived_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(arrived_at) AS nulls, COUNT(DISTINCT arrived_at) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM landed_files
UNION ALL
SELECT 'landed_files' AS table_name, 'content' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(content) AS nulls, COUNT(DISTINCT content) AS distinct_values, COUNT(*) FILTER (WHERE content = '') AS empty_strings, CAST(MIN(length(content)) AS INTEGER) AS min_length, CAST(MAX(length(content)) AS INTEGER) AS max_length FROM landed_files
UNION ALL
SELECT 'ingest_ledger' AS table_name, 'entry_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(entry_id) AS nulls, COUNT(DISTINCT entry_id) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM ingest_ledger
UNION ALL
SELECT 'ingest_ledger' AS table_name, 'content_md5' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(content_md5) AS nulls, COUNT(DISTINCT content_md5) AS distinct_values, COUNT(*) FILTER (WHERE content_md5 = '') AS empty_strings, CAST(MIN(length(content_md5)) AS INTEGER) AS min_length, CAST(MAX(length(content_md5)) AS INTEGER) AS max_length FROM ingest_ledger
UNION ALL
SELECT 'ingest_ledger' AS table_name, 'file_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(file_name) AS nulls, COUNT(DISTINCT file_name) AS distinct_values, COUNT(*) FILTER (WHERE file_name = '') AS empty_strings, CAST(MIN(length(file_name)) AS INTEGER) AS min_length, CAST(MAX(length(file_name)) AS INTEGER) AS max_length FROM ingest_ledger
UNION ALL
SELECT 'ingest_ledger' AS table_name, 'processed_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(processed_at) AS nulls, COUNT(DISTINCT processed_at) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM ingest_ledger
UNION ALL
SELECT 'ingest_ledger' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(status) AS nulls, COUNT(DISTINCT status) AS distinct_values, COUNT(*) FILTER (WHERE status = '') AS empty_strings, CAST(MIN(length(status)) AS INTEGER) AS min_length, CAST(MAX(length(status)) AS INTEGER) AS max_length FROM ingest_ledger
