-- Rows 1001 to 1500 of the latest pass in key order (DuckDB).
WITH s AS (SELECT rec_id, last_name, body, CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/' ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' || replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid FROM source_rows WHERE pass_no = 2),
o AS (SELECT row_number() OVER (ORDER BY rec_id, docid, body ASC NULLS FIRST) AS pos, rec_id, last_name FROM s)
SELECT pos, rec_id, last_name FROM o WHERE pos BETWEEN 1001 AND 1500
