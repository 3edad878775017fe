-- Complete and base-URL search addresses of latest-pass rows (DuckDB).
SELECT rec_id, last_name, doc_url AS complete_url, 'https://intranet.corp.example/' || page_path AS based_url FROM source_rows WHERE pass_no = 2
