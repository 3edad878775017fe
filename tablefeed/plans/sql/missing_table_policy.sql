-- Rows read per pass from the staff table, and one empty pass for the retired source,
-- which does not exist (DuckDB).
SELECT 'source_rows' AS source, true AS found, pass_no, count(*) AS rows_read FROM source_rows GROUP BY pass_no
UNION ALL
SELECT 'source_rows_retired', false, CAST(NULL AS INTEGER), CAST(0 AS BIGINT)
