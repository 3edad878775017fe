-- Old-style docids (Base64 of the comma-joined key, either alphabet, padding optional) that decode to UTF-8 text;
-- only the canonical encoding of the bytes is accepted, so re-encoding gives the docid back (DuckDB).
WITH c AS (
  SELECT req_id, docid,
    regexp_replace(replace(replace(docid, '-', '+'), '_', '/'), '=+$', '') AS s
  FROM authz_requests WHERE NOT contains(docid, '/') AND docid <> ''
), d AS (
  SELECT req_id, docid,
    CASE WHEN regexp_full_match(s, '[A-Za-z0-9+/]+') AND length(s) % 4 <> 1
         AND rtrim(to_base64(from_base64(s || repeat('=', (4 - length(s) % 4) % 4))), '=') = s
         THEN try(decode(from_base64(s || repeat('=', (4 - length(s) % 4) % 4)))) END AS decoded
  FROM c
)
SELECT req_id, docid, decoded FROM d WHERE decoded IS NOT NULL
