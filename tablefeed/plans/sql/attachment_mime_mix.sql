-- Attachments, bytes and oversize count per media type and decision (DuckDB).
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
SELECT mimetype, decision, count(*) AS attachments, sum(len) AS bytes, count(*) FILTER (WHERE oversize) AS oversize FROM p GROUP BY ALL
