-- Valid stored snapshot lines: a JSON object (after trimming white space) with a non-empty text docid (DuckDB).
WITH l AS (
  SELECT line_no, snap_version, trim(line, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS j FROM snapshot_lines
), p AS (
  SELECT line_no, snap_version, j FROM l WHERE json_valid(j) AND json_type(j) = 'OBJECT'
)
SELECT line_no, snap_version, json_extract_string(j, '$."doc:docid"') AS docid, json_extract_string(j, '$."doc:sum"') AS sum
FROM p
WHERE json_type(j, '$."doc:docid"') = 'VARCHAR' AND json_extract_string(j, '$."doc:docid"') <> ''
