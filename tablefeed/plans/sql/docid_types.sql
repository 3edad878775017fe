-- Rows per docid letter string (DuckDB).
SELECT CASE WHEN last_name IS NULL THEN 'BA' ELSE 'BF' END AS letters, count(*) AS rows FROM source_rows GROUP BY 1
