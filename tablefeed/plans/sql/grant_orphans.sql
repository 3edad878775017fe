-- Grants naming no record of the latest pass, counted per distinct grant (DuckDB).
SELECT g.user_name, g.rec_id, g.last_name, count(*) AS grants
FROM doc_grants g
WHERE NOT EXISTS (
  SELECT 1 FROM source_rows s WHERE s.pass_no = 2 AND s.rec_id = g.rec_id AND s.last_name IS NOT DISTINCT FROM g.last_name)
GROUP BY ALL
