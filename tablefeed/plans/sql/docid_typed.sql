-- Typed key columns rebuilt from docids with letters BF or BA (DuckDB).
WITH t AS (
  SELECT req_id, string_split(docid, '/') AS parts FROM authz_requests WHERE contains(docid, '/')
), k AS (
  SELECT req_id, parts[1] AS letters, parts[2] AS p1, parts[3] AS p2 FROM t WHERE len(parts) = 3 AND parts[1] IN ('BF', 'BA')
)
SELECT req_id, TRY_CAST(p1 AS BIGINT) AS rec_id,
  CASE WHEN letters = 'BA' THEN NULL ELSE url_decode(replace(p2, '+', '%20')) END AS last_name
FROM k
WHERE letters = 'BA' OR NOT contains(regexp_replace(p2, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
