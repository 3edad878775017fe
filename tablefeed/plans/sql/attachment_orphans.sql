-- Attachments whose owner is not in the latest pass (DuckDB).
SELECT a.att_id, a.rec_id, CAST(octet_length(a.content) AS BIGINT) AS bytes,
  EXISTS (SELECT 1 FROM source_rows s WHERE s.pass_no = 1 AND s.rec_id = a.rec_id) AS in_pass1
FROM attachments a
WHERE NOT EXISTS (SELECT 1 FROM source_rows s WHERE s.pass_no = 2 AND s.rec_id = a.rec_id)
