-- Display URL of each attachment: its trimmed fetch URL when set, else a generated address (DuckDB).
WITH a AS (
  SELECT att_id, trim(fetch_url, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS u FROM attachments
)
SELECT att_id,
  CASE WHEN u IS NOT NULL AND u <> '' THEN u ELSE 'dbconnector://staff.localhost/B/' || CAST(att_id AS VARCHAR) END AS displayurl,
  (u IS NOT NULL AND u <> '') AS used_column
FROM a
