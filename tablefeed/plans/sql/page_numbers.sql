-- 500-row page of every row per pass in key order (DuckDB).
WITH s AS (SELECT pass_no, rec_id, last_name, body, CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/' ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' || replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid FROM source_rows)
SELECT pass_no, rec_id, last_name,
  CAST((row_number() OVER (PARTITION BY pass_no ORDER BY rec_id, docid, body ASC NULLS FIRST) - 1) // 500 AS BIGINT) AS page
FROM s
