-- Position of each latest-pass row ordered by rec_id, last name at tertiary strength (nulls first) and docid (DuckDB).
-- Collation keys are ICU sort keys of the root rules ('en' has no tailoring); a key cut at its
-- first level separator (byte 01) compares at primary strength, at its second at secondary.
WITH s AS (SELECT rec_id, last_name, CASE WHEN last_name IS NULL THEN 'BA/' || CAST(rec_id AS VARCHAR) || '/' ELSE 'BF/' || CAST(rec_id AS VARCHAR) || '/' || replace(replace(replace(url_encode(last_name), '%20', '+'), '%2A', '*'), '~', '%7E') END AS docid FROM source_rows WHERE pass_no = 2)
SELECT row_number() OVER (ORDER BY rec_id, icu_sort_key(last_name, 'en') ASC NULLS FIRST, docid) AS pos, docid FROM s
