-- One feed document per attachment not excluded by the media-type policy (DuckDB).
WITH a AS (
  SELECT *, hex(coalesce(content, ''::BLOB)) AS h, CAST(octet_length(coalesce(content, ''::BLOB)) AS BIGINT) AS len FROM attachments
), s AS (
  SELECT a.*, CASE
    WHEN starts_with(h, '25504446') THEN 'application/pdf'
    WHEN starts_with(h, '504B0304') THEN 'application/zip'
    WHEN starts_with(h, '89504E47') THEN 'image/png'
    WHEN starts_with(h, '47494638') THEN 'image/gif'
    WHEN starts_with(h, '4D5A') THEN 'application/x-msdownload'
    WHEN regexp_matches(h, '^(?:20|09|0A|0D|0C|0B)*3C(?:68|48)(?:74|54)(?:6D|4D)(?:6C|4C)')
      OR regexp_matches(h, '^(?:20|09|0A|0D|0C|0B)*3C21(?:64|44)(?:6F|4F)(?:63|43)(?:74|54)(?:79|59)(?:70|50)(?:65|45)20(?:68|48)(?:74|54)(?:6D|4D)(?:6C|4C)')
      THEN 'text/html'
    WHEN starts_with(h, '7B') OR starts_with(h, '5B') THEN 'application/json'
    WHEN regexp_matches(left(h, 1024), '^(?:..)*?00') THEN 'application/octet-stream'
    WHEN h = '' THEN 'application/octet-stream'
    ELSE 'text/plain'
  END AS mimetype FROM a
), p AS (
  SELECT s.*, coalesce(m.level, 1) AS level,
    CASE WHEN coalesce(m.level, 1) > 0 THEN 'content' WHEN coalesce(m.level, 1) = 0 THEN 'no_content' ELSE 'excluded' END AS decision,
    len > 1048576 AS oversize
  FROM s LEFT JOIN mime_levels m ON m.mimetype = s.mimetype
)
, d AS (
  SELECT p.*, 'B/' || CAST(att_id AS VARCHAR) AS docid,
    trim(fetch_url, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS u,
    level > 0 AND len <= 1048576 AS sent
  FROM p WHERE level >= 0
)
SELECT docid, mimetype, CASE WHEN sent THEN to_base64(coalesce(content, ''::BLOB)) END AS content,
  CASE WHEN sent THEN len ELSE 0 END AS length, sha1(CASE WHEN level > 0 AND len <= 1048576 THEN coalesce(content, ''::BLOB) ELSE ''::BLOB END || encode('<html><title>' || 'Database Connector Result att_id=' || CAST(att_id AS VARCHAR) || '</title><body><table border="1"><tr bgcolor="#9acd32"><th>att_id</th><th>rec_id</th><th>version</th><th>file_name</th><th>fetch_url</th></tr><tr>' || '<td>' || CAST(att_id AS VARCHAR) || '</td><td>' || CAST(rec_id AS VARCHAR) || '</td><td>' || replace(replace(replace(coalesce(version, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td><td>' || replace(replace(replace(coalesce(file_name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td><td>' || replace(replace(replace(coalesce(fetch_url, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td></tr></table></body></html>')) AS sum,
  CASE WHEN u IS NOT NULL AND u <> '' THEN u ELSE 'dbconnector://staff.localhost/' || docid END AS displayurl,
  CASE WHEN modified_at IS NULL THEN NULL ELSE strftime(timezone('UTC', modified_at), '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(microsecond(timezone('UTC', modified_at)) % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END AS lastmodified, 'false' AS ispublic,
  map_from_entries(list_filter([
    {'k': 'rec_id', 'v': CAST(rec_id AS VARCHAR)}, {'k': 'version', 'v': version}, {'k': 'file_name', 'v': file_name},
    {'k': 'fetch_url', 'v': CASE WHEN u IS NOT NULL AND u <> '' THEN NULL ELSE fetch_url END}], lambda e: e.v IS NOT NULL)) AS metadata
FROM d
