-- Documents to resend after a stop: each docid whose latest parsed handle was never acknowledged,
-- numbered in queue order (DuckDB).
WITH p AS (
  SELECT handle_id, queued_at, acked_at, handle AS j FROM feed_handles
  WHERE json_valid(handle) AND json_type(handle) = 'OBJECT'
    AND json_type(handle, '$."doc:docid"') = 'VARCHAR' AND json_extract_string(handle, '$."doc:docid"') <> ''
), d AS (
  SELECT *, json_extract_string(j, '$."doc:docid"') AS docid, json_extract_string(j, '$."doc:action"') AS action,
    row_number() OVER (PARTITION BY json_extract_string(j, '$."doc:docid"') ORDER BY queued_at DESC, handle_id DESC) AS latest
  FROM p
)
SELECT row_number() OVER (ORDER BY queued_at, handle_id) AS seq, docid, action, handle_id, timezone('UTC', queued_at) AS queued_at
FROM d WHERE latest = 1 AND acked_at IS NULL
