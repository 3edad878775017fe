-- First keyset page after cursor -1: 500 rows plus ties of the last rec_id (DuckDB).
WITH s AS (SELECT rec_id, last_name FROM source_rows WHERE pass_no = 2 AND rec_id > -1),
e AS (SELECT max(rec_id) AS edge FROM (SELECT rec_id FROM s ORDER BY rec_id LIMIT 500))
SELECT rec_id, last_name, edge AS next_cursor FROM s, e WHERE rec_id <= edge
