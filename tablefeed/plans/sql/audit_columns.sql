-- Rows, nulls, blank texts and longest text form per pass and crawl column (DuckDB).
WITH t AS (
  SELECT rec_id, last_name, pass_no,
    first_name, email, dept_code, doc_url, page_path, body,
    CAST(rec_id AS VARCHAR) AS v_rec_id, last_name AS v_last_name, first_name AS v_first_name,
    email AS v_email, dept_code AS v_dept_code, CAST(salary AS VARCHAR) AS v_salary,
    CASE WHEN rating IS NULL THEN NULL WHEN isnan(rating) THEN 'NaN'
         WHEN isinf(rating) AND rating > 0 THEN 'Infinity' WHEN isinf(rating) THEN '-Infinity'
         ELSE CAST(rating AS VARCHAR) END AS v_rating,
    CAST(active AS VARCHAR) AS v_active, CAST(hired_on AS VARCHAR) AS v_hired_on,
    CASE WHEN modified_at IS NULL THEN NULL ELSE
      strftime(timezone('UTC', modified_at), '%Y-%m-%d %H:%M:%S') || '.' ||
      coalesce(nullif(rtrim(lpad(CAST(microsecond(timezone('UTC', modified_at)) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
    END AS v_modified_at,
    doc_url AS v_doc_url, page_path AS v_page_path, body AS v_body
  FROM source_rows
)
SELECT pass_no, 'rec_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_rec_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(max(length(v_rec_id)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'last_name' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_last_name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE last_name IS NOT NULL AND trim(last_name, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '') AS BIGINT) AS blanks, CAST(max(length(v_last_name)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'first_name' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_first_name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE first_name IS NOT NULL AND trim(first_name, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '') AS BIGINT) AS blanks, CAST(max(length(v_first_name)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'email' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_email IS NULL) AS nulls, CAST(count(*) FILTER (WHERE email IS NOT NULL AND trim(email, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '') AS BIGINT) AS blanks, CAST(max(length(v_email)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'dept_code' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_dept_code IS NULL) AS nulls, CAST(count(*) FILTER (WHERE dept_code IS NOT NULL AND trim(dept_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '') AS BIGINT) AS blanks, CAST(max(length(v_dept_code)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'salary' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_salary IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(max(length(v_salary)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'rating' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_rating IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(max(length(v_rating)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'active' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_active IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(max(length(v_active)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'hired_on' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_hired_on IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(max(length(v_hired_on)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'modified_at' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_modified_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(max(length(v_modified_at)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'doc_url' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_doc_url IS NULL) AS nulls, CAST(count(*) FILTER (WHERE doc_url IS NOT NULL AND trim(doc_url, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '') AS BIGINT) AS blanks, CAST(max(length(v_doc_url)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'page_path' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_page_path IS NULL) AS nulls, CAST(count(*) FILTER (WHERE page_path IS NOT NULL AND trim(page_path, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '') AS BIGINT) AS blanks, CAST(max(length(v_page_path)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
UNION ALL
SELECT pass_no, 'body' AS "column", count(*) AS rows, count(*) FILTER (WHERE v_body IS NULL) AS nulls, CAST(count(*) FILTER (WHERE body IS NOT NULL AND trim(body, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '') AS BIGINT) AS blanks, CAST(max(length(v_body)) AS INTEGER) AS max_chars FROM t GROUP BY pass_no
