-- Attachments whose content is over the 1 MiB limit (DuckDB).
SELECT att_id, rec_id, file_name, CAST(octet_length(content) AS BIGINT) AS length
FROM attachments WHERE octet_length(content) > 1048576
