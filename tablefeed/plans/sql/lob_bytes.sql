-- Large-object bytes of attachments and of latest-pass bodies (DuckDB).
SELECT 'attachments' AS source, att_id AS id, coalesce(content, ''::BLOB) AS bytes, CAST(octet_length(coalesce(content, ''::BLOB)) AS BIGINT) AS length FROM attachments
UNION ALL
SELECT 'source_rows', rec_id, encode(coalesce(body, '')), CAST(octet_length(encode(coalesce(body, ''))) AS BIGINT) FROM source_rows WHERE pass_no = 2
