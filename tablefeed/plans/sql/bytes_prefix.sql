-- First 16 bytes of each attachment's content (DuckDB).
SELECT att_id, CASE WHEN content IS NULL THEN NULL ELSE unhex(left(hex(content), 32)) END AS head FROM attachments
