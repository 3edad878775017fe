-- Form-URL encoding of last names and its decoding (DuckDB).
SELECT last_name, replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') AS encoded, url_decode(replace(replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E'), '+', '%20')) AS decoded FROM source_rows WHERE last_name IS NOT NULL
