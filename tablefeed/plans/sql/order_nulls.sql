-- Latest-pass rows ordered by last name (nulls first), rec_id and docid (DuckDB).
WITH s AS (SELECT rec_id, last_name, CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/' ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' || replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid FROM source_rows WHERE pass_no = 2)
SELECT row_number() OVER (ORDER BY last_name ASC NULLS FIRST, rec_id, docid) AS pos, docid, rec_id FROM s
