-- Full latest-pass rows of the added or updated docids (DuckDB).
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
), x AS (
  SELECT *,
    '<staff><title>' || replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</title>' ||
    CASE WHEN coalesce(v_active, '') = '' THEN '<active/>' ELSE '<active>' || replace(replace(replace(v_active, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</active>' END ||
    CASE WHEN coalesce(v_body, '') = '' THEN '<body/>' ELSE '<body>' || replace(replace(replace(v_body, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</body>' END ||
    CASE WHEN coalesce(v_dept_code, '') = '' THEN '<dept_code/>' ELSE '<dept_code>' || replace(replace(replace(v_dept_code, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</dept_code>' END ||
    CASE WHEN coalesce(v_doc_url, '') = '' THEN '<doc_url/>' ELSE '<doc_url>' || replace(replace(replace(v_doc_url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</doc_url>' END ||
    CASE WHEN coalesce(v_email, '') = '' THEN '<email/>' ELSE '<email>' || replace(replace(replace(v_email, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</email>' END ||
    CASE WHEN coalesce(v_first_name, '') = '' THEN '<first_name/>' ELSE '<first_name>' || replace(replace(replace(v_first_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</first_name>' END ||
    CASE WHEN coalesce(v_hired_on, '') = '' THEN '<hired_on/>' ELSE '<hired_on>' || v_hired_on || '</hired_on>' END ||
    CASE WHEN coalesce(v_last_name, '') = '' THEN '<last_name/>' ELSE '<last_name>' || replace(replace(replace(v_last_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</last_name>' END ||
    CASE WHEN coalesce(v_modified_at, '') = '' THEN '<modified_at/>' ELSE '<modified_at>' || v_modified_at || '</modified_at>' END ||
    CASE WHEN coalesce(v_page_path, '') = '' THEN '<page_path/>' ELSE '<page_path>' || replace(replace(replace(v_page_path, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</page_path>' END ||
    CASE WHEN coalesce(v_rating, '') = '' THEN '<rating/>' ELSE '<rating>' || v_rating || '</rating>' END ||
    CASE WHEN coalesce(v_rec_id, '') = '' THEN '<rec_id/>' ELSE '<rec_id>' || v_rec_id || '</rec_id>' END ||
    CASE WHEN coalesce(v_salary, '') = '' THEN '<salary/>' ELSE '<salary>' || v_salary || '</salary>' END ||
    '</staff>' AS xml
  FROM r
),
c AS (
SELECT rec_id, last_name, pass_no,
  CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/'
       ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' ||
            replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid,
  sha1(xml) AS sum
FROM x WHERE NOT regexp_matches(coalesce(v_last_name,'')||coalesce(v_first_name,'')||coalesce(v_email,'')||coalesce(v_dept_code,'')||coalesce(v_doc_url,'')||coalesce(v_page_path,'')||coalesce(v_body,''), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')

),
o AS (SELECT docid, max(sum) AS sum FROM c WHERE pass_no = 1 GROUP BY docid),
n AS (SELECT docid, max(sum) AS sum FROM c WHERE pass_no = 2 GROUP BY docid),
f AS (
  SELECT coalesce(n.docid, o.docid) AS docid,
    CASE WHEN o.docid IS NULL THEN 'ADD' WHEN n.docid IS NULL THEN 'DELETE'
         WHEN o.sum IS DISTINCT FROM n.sum THEN 'UPDATE' END AS action,
    o.sum AS old_sum, n.sum AS new_sum
  FROM o FULL OUTER JOIN n ON o.docid = n.docid
), ff AS (SELECT * FROM f WHERE action IS NOT NULL)
, sr AS (
  SELECT s.*, CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/'
       ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' ||
            replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid
  FROM source_rows s
)
SELECT sr.docid, ff.action, rec_id, last_name, first_name, email, dept_code, salary, rating, active, hired_on,
  timezone('UTC', modified_at) AS modified_at, doc_url, page_path, body, pass_no, timezone('UTC', extracted_at) AS extracted_at
FROM sr JOIN ff ON sr.docid = ff.docid
WHERE sr.pass_no = 2 AND ff.action IN ('ADD', 'UPDATE')
