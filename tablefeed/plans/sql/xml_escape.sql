-- Bodies with & < > escaped (DuckDB).
SELECT rec_id, body, replace(replace(replace(body, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS escaped FROM source_rows WHERE body IS NOT NULL
