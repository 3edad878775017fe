-- Key spec of each crawl setting resolved, ignoring case, to the real column names of its source table (DuckDB).
WITH s AS (
  SELECT setting_id, source_table, string_split(key_spec, ',') AS names FROM crawl_settings
), n AS (
  SELECT setting_id, source_table, i, trim(names[i], chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name
  FROM s, range(1, len(names) + 1) AS g(i)
), m AS (
  SELECT n.setting_id, n.i, n.name, c.column_name
  FROM n LEFT JOIN information_schema.columns c ON c.table_name = n.source_table AND lower(c.column_name) = lower(n.name) AND n.name <> ''
), r AS (
  SELECT setting_id, bool_and(column_name IS NOT NULL) AS ok, list(column_name ORDER BY i) AS columns FROM m GROUP BY setting_id
)
SELECT setting_id, ok, CASE WHEN ok THEN columns END AS columns FROM r
