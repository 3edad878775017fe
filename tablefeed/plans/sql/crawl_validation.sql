-- Every finding of every crawl setting against its source table; column names match ignoring case (DuckDB).
WITH s AS (
  SELECT setting_id, source_table, key_spec, mode, rows_per_page,
    nullif(trim(url_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS url_column,
    nullif(trim(id_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS id_column,
    nullif(trim(lob_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS lob_column,
    nullif(trim(fetch_url_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS fetch_url_column,
    nullif(trim(last_modified_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS last_modified_column
  FROM crawl_settings
), k AS (
  SELECT setting_id, source_table, key_spec, string_split(key_spec, ',') AS names FROM crawl_settings
), kn AS (
  SELECT setting_id, source_table, trim(names[i], chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name
  FROM k, range(1, len(names) + 1) AS g(i)
), kr AS (
  SELECT kn.setting_id, bool_and(kn.name <> '' AND c.column_name IS NOT NULL) AS ok
  FROM kn LEFT JOIN information_schema.columns c ON c.table_name = kn.source_table AND lower(c.column_name) = lower(kn.name)
  GROUP BY kn.setting_id
), named AS (
  SELECT setting_id, source_table, 'url_column' AS opt, url_column AS name FROM s WHERE url_column IS NOT NULL
  UNION ALL SELECT setting_id, source_table, 'id_column', id_column FROM s WHERE id_column IS NOT NULL
  UNION ALL SELECT setting_id, source_table, 'lob_column', lob_column FROM s WHERE lob_column IS NOT NULL
  UNION ALL SELECT setting_id, source_table, 'fetch_url_column', fetch_url_column FROM s WHERE fetch_url_column IS NOT NULL
  UNION ALL SELECT setting_id, source_table, 'last_modified_column', last_modified_column FROM s WHERE last_modified_column IS NOT NULL
), resolved AS (
  SELECT n.setting_id, n.opt, n.name, c.data_type
  FROM named n LEFT JOIN information_schema.columns c ON c.table_name = n.source_table AND lower(c.column_name) = lower(n.name)
)
SELECT DISTINCT * FROM (
  SELECT k.setting_id, 'bad_key' AS finding, k.key_spec AS detail FROM k JOIN kr USING (setting_id) WHERE NOT kr.ok
  UNION ALL
  SELECT setting_id, 'missing_column', name FROM resolved WHERE data_type IS NULL
  UNION ALL
  SELECT setting_id, 'mode_needs_column', '' FROM s
  WHERE (lower(mode) = 'url' AND url_column IS NULL) OR (lower(mode) = 'docid' AND id_column IS NULL) OR (lower(mode) = 'lob' AND lob_column IS NULL)
  UNION ALL
  SELECT setting_id, 'bad_last_modified', name FROM resolved
  WHERE opt = 'last_modified_column' AND data_type IS NOT NULL AND data_type NOT IN ('TIMESTAMP WITH TIME ZONE', 'TIMESTAMP')
  UNION ALL
  SELECT setting_id, 'bad_page_size', CAST(rows_per_page AS VARCHAR) FROM s WHERE rows_per_page <= 0
)
