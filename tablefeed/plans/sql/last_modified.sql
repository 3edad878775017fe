-- ISO-8601 last-modified text per setting naming a last-modified column and latest-pass row (DuckDB).
WITH s AS (
  SELECT setting_id, lower(trim(last_modified_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))) AS col FROM crawl_settings WHERE last_modified_column IS NOT NULL
)
SELECT s.setting_id, r.rec_id,
  CASE WHEN s.col = 'modified_at' THEN CASE WHEN r.modified_at IS NULL THEN NULL ELSE strftime(timezone('UTC', r.modified_at), '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(microsecond(timezone('UTC', r.modified_at)) % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END
       WHEN s.col = 'extracted_at' THEN CASE WHEN r.extracted_at IS NULL THEN NULL ELSE strftime(timezone('UTC', r.extracted_at), '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(microsecond(timezone('UTC', r.extracted_at)) % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END END AS lastmodified
FROM s, source_rows r WHERE r.pass_no = 2
