-- Landed files whose content the ledger has not seen, first arrival per content.
WITH f AS (SELECT file_id, arrived_at, md5(content) AS content_md5 FROM landed_files),
n AS (SELECT * FROM f WHERE content_md5 NOT IN (SELECT content_md5 FROM ingest_ledger WHERE content_md5 IS NOT NULL))
SELECT file_id, content_md5, arrived_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY content_md5 ORDER BY arrived_at, file_id) AS rn FROM n
) WHERE rn = 1
