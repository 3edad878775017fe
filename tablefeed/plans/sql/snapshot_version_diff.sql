-- Feed between stored snapshot versions 6 and 7, one sum per docid (greatest, nulls lowest) (DuckDB).
WITH l AS (
  SELECT line_no, snap_version, trim(line, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS j FROM snapshot_lines
), s AS (
  SELECT snap_version, json_extract_string(j, '$."doc:docid"') AS docid, json_extract_string(j, '$."doc:sum"') AS sum
  FROM l WHERE json_valid(j) AND json_type(j) = 'OBJECT'
    AND json_type(j, '$."doc:docid"') = 'VARCHAR' AND json_extract_string(j, '$."doc:docid"') <> ''
), o AS (SELECT docid, max(sum) AS sum FROM s WHERE snap_version = 6 GROUP BY docid),
n AS (SELECT docid, max(sum) AS sum FROM s WHERE snap_version = 7 GROUP BY docid),
f AS (
  SELECT coalesce(n.docid, o.docid) AS docid,
    CASE WHEN o.docid IS NULL THEN 'ADD' WHEN n.docid IS NULL THEN 'DELETE'
         WHEN o.sum IS DISTINCT FROM n.sum THEN 'UPDATE' END AS action,
    o.sum AS old_sum, n.sum AS new_sum
  FROM o FULL OUTER JOIN n ON o.docid = n.docid
)
SELECT * FROM f WHERE action IS NOT NULL
