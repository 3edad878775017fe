-- Content length of each attachment against the 1 MiB limit (DuckDB).
SELECT att_id, len AS length, len > 1048576 AS oversize, CASE WHEN len > 1048576 THEN 0 ELSE len END AS sent_length
FROM (SELECT att_id, CAST(octet_length(coalesce(content, ''::BLOB)) AS BIGINT) AS len FROM attachments)
