-- Rows of the latest pass returned unaltered, as the read-only crawl statement selects them (DuckDB).
SELECT rec_id, last_name, first_name, email, dept_code, salary, rating, active, hired_on,
  timezone('UTC', modified_at) AS modified_at, doc_url, page_path, body, pass_no, timezone('UTC', extracted_at) AS extracted_at
FROM source_rows WHERE pass_no = 2
