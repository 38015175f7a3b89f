-- Staged names longer than the dimension column that holds them.
WITH staging AS {{stage_increments}}
SELECT 'city_name' AS "column", city_id AS key_value, city_name AS value, CAST(length(city_name) AS INTEGER) AS length, count(*) AS staging_rows
FROM staging WHERE length(city_name) > 50 GROUP BY city_id, city_name
UNION ALL SELECT 'first_name', customer_id, first_name, CAST(length(first_name) AS INTEGER), count(*)
FROM staging WHERE length(first_name) > 15 GROUP BY customer_id, first_name
UNION ALL SELECT 'last_name', customer_id, last_name, CAST(length(last_name) AS INTEGER), count(*)
FROM staging WHERE length(last_name) > 15 GROUP BY customer_id, last_name
UNION ALL SELECT 'item_name', item_id, item_name, CAST(length(item_name) AS INTEGER), count(*)
FROM staging WHERE length(item_name) > 50 GROUP BY item_id, item_name
