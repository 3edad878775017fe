-- SHA-1 of each attachment's content, null content as zero bytes (DuckDB).
SELECT att_id, sha1(coalesce(content, ''::BLOB)) AS sha1 FROM attachments
