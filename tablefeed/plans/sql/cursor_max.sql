-- Polling cursor per pass: the greatest rec_id delivered, never below the start cursor -1 (DuckDB).
SELECT pass_no, greatest(CAST(-1 AS BIGINT), max(rec_id)) AS cursor FROM source_rows GROUP BY pass_no
