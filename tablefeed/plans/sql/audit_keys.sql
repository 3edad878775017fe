-- Null key parts and docids shared by several rows, per pass (DuckDB).
WITH s AS (SELECT *, CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/' ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' || replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid FROM source_rows)
SELECT pass_no, 'null_key' AS finding, docid, count(*) AS rows, CAST(NULL AS BIGINT) AS distinct_rows FROM s WHERE last_name IS NULL GROUP BY pass_no, docid
UNION ALL
SELECT pass_no, 'duplicate_docid', docid, count(*), count(DISTINCT (rec_id, last_name, first_name, email, dept_code, salary, rating, active, hired_on, modified_at, doc_url, page_path, body))
FROM s GROUP BY pass_no, docid HAVING count(*) > 1
