-- One-line standard Base64 of each attachment's content (DuckDB).
SELECT att_id, to_base64(content) AS b64 FROM attachments
