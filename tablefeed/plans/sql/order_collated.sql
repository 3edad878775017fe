-- Distinct last names ranked under the root collation at tertiary strength (DuckDB).
-- Collation keys are ICU sort keys of the root rules ('en' has no tailoring); a key cut at its
-- first level separator (byte 01) compares at primary strength, at its second at secondary.
SELECT last_name, dense_rank() OVER (ORDER BY icu_sort_key(last_name, 'en')) AS rank
FROM (SELECT DISTINCT last_name FROM source_rows WHERE last_name IS NOT NULL)
