-- Three-way comparison of each record's greatest earlier and latest last name at three strengths (DuckDB).
-- Collation keys are ICU sort keys of the root rules ('en' has no tailoring); a key cut at its
-- first level separator (byte 01) compares at primary strength, at its second at secondary.
WITH p AS (
  SELECT rec_id, max(last_name) FILTER (WHERE pass_no = 1) AS a, max(last_name) FILTER (WHERE pass_no = 2) AS b
  FROM source_rows GROUP BY rec_id
  HAVING count(*) FILTER (WHERE pass_no = 1) > 0 AND count(*) FILTER (WHERE pass_no = 2) > 0
), q AS (SELECT * FROM p WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT rec_id, 'primary' AS strength, a, b, CASE WHEN regexp_extract(icu_sort_key(a, 'en'), '^((?:..)*?)01', 1) < regexp_extract(icu_sort_key(b, 'en'), '^((?:..)*?)01', 1) THEN -1 WHEN regexp_extract(icu_sort_key(a, 'en'), '^((?:..)*?)01', 1) > regexp_extract(icu_sort_key(b, 'en'), '^((?:..)*?)01', 1) THEN 1 ELSE 0 END AS cmp FROM q
UNION ALL SELECT rec_id, 'secondary', a, b, CASE WHEN regexp_extract(icu_sort_key(a, 'en'), '^((?:..)*?01(?:..)*?)01', 1) < regexp_extract(icu_sort_key(b, 'en'), '^((?:..)*?01(?:..)*?)01', 1) THEN -1 WHEN regexp_extract(icu_sort_key(a, 'en'), '^((?:..)*?01(?:..)*?)01', 1) > regexp_extract(icu_sort_key(b, 'en'), '^((?:..)*?01(?:..)*?)01', 1) THEN 1 ELSE 0 END FROM q
UNION ALL SELECT rec_id, 'tertiary', a, b, CASE WHEN icu_sort_key(a, 'en') < icu_sort_key(b, 'en') THEN -1 WHEN icu_sort_key(a, 'en') > icu_sort_key(b, 'en') THEN 1 ELSE 0 END FROM q
