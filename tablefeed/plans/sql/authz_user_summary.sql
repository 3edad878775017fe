-- Authorization answers per user: requests, permits, denies, undecodable docids and batches (DuckDB).
WITH r AS (
  SELECT req_id, batch_id, user_name, docid, contains(docid, '/') AS typed, string_split(docid, '/') AS parts FROM authz_requests
), t AS (
  SELECT req_id, parts, parts[1] AS letters,
    (len(parts) - 1 = length(parts[1]) AND regexp_full_match(parts[1], '[A-K]+')) AS shape_ok
  FROM r WHERE typed
), p AS (
  SELECT req_id, i, substr(letters, i, 1) AS letter, parts[i + 1] AS part
  FROM t, range(1, length(letters) + 1) AS g(i) WHERE shape_ok
), v AS (
  SELECT req_id, i,
    CASE WHEN letter = 'A' THEN ''
         WHEN letter = 'F' THEN
           CASE WHEN contains(regexp_replace(part, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN NULL
                ELSE url_decode(replace(part, '+', '%20')) END
         ELSE part END AS val
  FROM p
), typed AS (
  SELECT req_id, CASE WHEN count(*) FILTER (WHERE val IS NULL) > 0 THEN NULL ELSE string_agg(val, ',' ORDER BY i) END AS decoded
  FROM v GROUP BY req_id
), lc AS (
  SELECT req_id, docid, regexp_replace(replace(replace(docid, '-', '+'), '_', '/'), '=+$', '') AS s FROM r WHERE NOT typed
), legacy AS (
  SELECT req_id,
    CASE WHEN docid <> '' AND regexp_full_match(s, '[A-Za-z0-9+/]+') AND length(s) % 4 <> 1
              AND rtrim(to_base64(from_base64(s || repeat('=', (4 - length(s) % 4) % 4))), '=') = s
         THEN try(decode(from_base64(s || repeat('=', (4 - length(s) % 4) % 4)))) END AS decoded
  FROM lc
), dec AS (
  SELECT r.req_id, r.batch_id, r.user_name, r.docid, coalesce(t.decoded, l.decoded) AS decoded
  FROM r LEFT JOIN typed t USING (req_id) LEFT JOIN legacy l USING (req_id)
), g AS (
  SELECT DISTINCT user_name, CAST(rec_id AS VARCHAR) || ',' || coalesce(last_name, '') AS k FROM doc_grants
), s AS (
  SELECT d.*, CASE WHEN EXISTS (SELECT 1 FROM g WHERE g.user_name = d.user_name AND g.k = d.decoded) THEN 'PERMIT' ELSE 'DENY' END AS status
  FROM dec d
)
SELECT user_name, count(*) AS requests, count(*) FILTER (WHERE status = 'PERMIT') AS permits,
  count(*) FILTER (WHERE status = 'DENY') AS denies, count(*) FILTER (WHERE decoded IS NULL) AS undecodable,
  count(DISTINCT batch_id) AS batches
FROM s GROUP BY user_name
