-- Last names of both passes, one per class of names equal at secondary strength (its smallest member) (DuckDB).
-- Collation keys are ICU sort keys of the root rules ('en' has no tailoring); a key cut at its
-- first level separator (byte 01) compares at primary strength, at its second at secondary.
SELECT min(last_name) AS last_name
FROM (SELECT DISTINCT last_name FROM source_rows WHERE last_name IS NOT NULL AND pass_no IN (1, 2))
GROUP BY regexp_extract(icu_sort_key(last_name, 'en'), '^((?:..)*?01(?:..)*?)01', 1)
