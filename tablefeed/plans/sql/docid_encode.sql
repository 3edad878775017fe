-- Typed docid of every source row (DuckDB).
SELECT rec_id, last_name, CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/' ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' || replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid FROM source_rows
