-- Docids a stored snapshot version records on more than one valid line (DuckDB).
WITH l AS (
  SELECT line_no, snap_version, trim(line, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS j FROM snapshot_lines
), s AS (
  SELECT snap_version, json_extract_string(j, '$."doc:docid"') AS docid, json_extract_string(j, '$."doc:sum"') AS sum
  FROM l WHERE json_valid(j) AND json_type(j) = 'OBJECT'
    AND json_type(j, '$."doc:docid"') = 'VARCHAR' AND json_extract_string(j, '$."doc:docid"') <> ''
)
SELECT snap_version, docid, count(*) AS lines, count(DISTINCT sum) AS sums FROM s GROUP BY ALL HAVING count(*) > 1
