-- Web-feed documents whose search URL is the trimmed base URL followed by the id column (DuckDB).
WITH t AS (
  SELECT rec_id, last_name, pass_no,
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
), r AS (
  SELECT *,
    'Database Connector Result rec_id=' ||
      CASE WHEN v_rec_id IS NULL OR trim(v_rec_id, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '' THEN '' ELSE v_rec_id END ||
      ' last_name=' ||
      CASE WHEN v_last_name IS NULL OR trim(v_last_name, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) = '' THEN '' ELSE v_last_name END
      AS title
  FROM t
)
SELECT 'B/' || v_rec_id AS docid, 'https://intranet.corp.example/' || v_page_path AS searchurl, 'add' AS action, 'web' AS feedtype, map_from_entries(list_filter([{'k': 'last_name', 'v': v_last_name}, {'k': 'first_name', 'v': v_first_name}, {'k': 'email', 'v': v_email}, {'k': 'dept_code', 'v': v_dept_code}, {'k': 'salary', 'v': v_salary}, {'k': 'rating', 'v': v_rating}, {'k': 'active', 'v': v_active}, {'k': 'hired_on', 'v': v_hired_on}, {'k': 'doc_url', 'v': v_doc_url}, {'k': 'body', 'v': v_body}], lambda e: e.v IS NOT NULL)) AS metadata FROM t WHERE pass_no = 2
