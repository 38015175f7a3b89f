-- Keys whose names have several exact spellings in staging, and how many remain after folding.
WITH staging AS {{stage_increments}},
long AS (
    SELECT 'city_name' AS "column", city_id AS key_value, city_name AS value FROM staging
    UNION ALL SELECT 'first_name', customer_id, first_name FROM staging
    UNION ALL SELECT 'last_name', customer_id, last_name FROM staging
    UNION ALL SELECT 'item_name', item_id, item_name FROM staging
)
SELECT "column", key_value, count(DISTINCT value) AS spellings,
       count(DISTINCT lower(regexp_replace(value, '^\s+|\s+$', '', 'g'))) AS folded,
       count(*) FILTER (WHERE value IS NULL) AS null_rows
FROM long GROUP BY "column", key_value HAVING count(DISTINCT value) > 1
