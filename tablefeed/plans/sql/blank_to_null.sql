-- Optional text settings with blanks as null and surrounding white space removed (DuckDB).
SELECT setting_id,
  nullif(trim(url_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS url_column,
  nullif(trim(id_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS id_column,
  nullif(trim(lob_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS lob_column,
  nullif(trim(fetch_url_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS fetch_url_column,
  nullif(trim(last_modified_column, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS last_modified_column,
  nullif(trim(base_url, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS base_url,
  nullif(trim(collation_strength, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS collation_strength
FROM crawl_settings
