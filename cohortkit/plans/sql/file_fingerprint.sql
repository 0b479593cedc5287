-- MD5, byte size, line count and copy count of every landed file.
WITH p AS (
  SELECT file_id, md5(content) AS content_md5, CAST(strlen(content) AS BIGINT) AS n_bytes,
         CAST(CASE WHEN content = '' THEN 0
                   ELSE length(content) - length(replace(content, chr(10), ''))
                        + CASE WHEN ends_with(content, chr(10)) THEN 0 ELSE 1 END END AS BIGINT) AS n_lines
  FROM landed_files
)
SELECT file_id, content_md5, n_bytes, n_lines, COUNT(*) OVER (PARTITION BY content_md5) AS copies FROM p
