-- The doc:content property of each parsed handle, withheld when its media type's level is 0 or below (DuckDB).
WITH h AS (
  SELECT handle_id, trim(handle, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS j FROM feed_handles
), p AS (
  SELECT handle_id, j, json_extract_string(j, '$."doc:docid"') AS docid, json_extract_string(j, '$."doc:mimetype"') AS mimetype,
    json_extract_string(j, '$."doc:content"') AS value
  FROM h
  WHERE json_valid(j) AND json_type(j) = 'OBJECT'
    AND json_type(j, '$."doc:docid"') = 'VARCHAR' AND json_extract_string(j, '$."doc:docid"') <> ''
)
SELECT handle_id, docid, CASE WHEN coalesce(m.level, 1) <= 0 THEN NULL ELSE value END AS value
FROM p LEFT JOIN mime_levels m ON m.mimetype = p.mimetype
