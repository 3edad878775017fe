-- Whether each crawl setting with a resolvable key can be polled by key-greater-than-cursor:
-- exactly one integer key column without nulls (DuckDB).
WITH s AS (
  SELECT setting_id, source_table, string_split(key_spec, ',') AS names FROM crawl_settings
), n AS (
  SELECT setting_id, source_table, i, trim(names[i], chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name
  FROM s, range(1, len(names) + 1) AS g(i)
), m AS (
  SELECT n.setting_id, n.source_table, n.i, c.column_name, c.data_type
  FROM n LEFT JOIN information_schema.columns c ON c.table_name = n.source_table AND lower(c.column_name) = lower(n.name) AND n.name <> ''
), r AS (
  SELECT setting_id, any_value(source_table) AS source_table, count(*) AS k, any_value(column_name) AS col, any_value(data_type) AS dtype
  FROM m GROUP BY setting_id HAVING bool_and(column_name IS NOT NULL)
), nulls AS (
  SELECT 'source_rows' AS source_table, col, nulls FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM source_rows) ON COLUMNS(*) INTO NAME col VALUE nulls)
  UNION ALL
  SELECT 'attachments', col, nulls FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM attachments) ON COLUMNS(*) INTO NAME col VALUE nulls)
)
SELECT r.setting_id, r.k = 1 AS single, r.k = 1 AND r.dtype IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') AS integer,
  CASE WHEN r.k = 1 THEN nulls.nulls END AS null_keys,
  r.k = 1 AND r.dtype IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') AND nulls.nulls = 0 AS ok
FROM r LEFT JOIN nulls ON nulls.source_table = r.source_table AND nulls.col = r.col AND r.k = 1
