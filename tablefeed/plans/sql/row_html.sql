-- Default HTML table of every row (DuckDB).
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
SELECT rec_id, last_name, pass_no, '<html><title>' || replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</title><body><table border="1"><tr bgcolor="#9acd32"><th>rec_id</th><th>last_name</th><th>first_name</th><th>email</th><th>dept_code</th><th>salary</th><th>rating</th><th>active</th><th>hired_on</th><th>doc_url</th><th>page_path</th><th>body</th></tr><tr>' || '<td>' || coalesce(v_rec_id, '') || '</td>' || '<td>' || replace(replace(replace(coalesce(v_last_name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || '<td>' || replace(replace(replace(coalesce(v_first_name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || '<td>' || replace(replace(replace(coalesce(v_email, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || '<td>' || replace(replace(replace(coalesce(v_dept_code, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || '<td>' || coalesce(v_salary, '') || '</td>' || '<td>' || coalesce(v_rating, '') || '</td>' || '<td>' || coalesce(v_active, '') || '</td>' || '<td>' || coalesce(v_hired_on, '') || '</td>' || '<td>' || replace(replace(replace(coalesce(v_doc_url, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || '<td>' || replace(replace(replace(coalesce(v_page_path, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || '<td>' || replace(replace(replace(coalesce(v_body, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || '</tr></table></body></html>' AS html FROM r
