-- New staging keys with several spellings or names wider than the dimension.
WITH staging AS {{stage_increments}},
city AS (
    SELECT city_id AS k, count(*) AS spellings, bool_or(coalesce(length(city_name) > 50, false)) AS too_long
    FROM (SELECT DISTINCT city_id, city_name FROM staging
          WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM d_city WHERE city_id IS NOT NULL))
    GROUP BY city_id
),
customer AS (
    SELECT customer_id AS k, count(*) AS spellings,
           bool_or(coalesce(length(first_name) > 15, false) OR coalesce(length(last_name) > 15, false)) AS too_long
    FROM (SELECT DISTINCT customer_id, first_name, last_name FROM staging
          WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM d_customer WHERE customer_id IS NOT NULL))
    GROUP BY customer_id
),
item AS (
    SELECT item_id AS k, count(*) AS spellings, bool_or(coalesce(length(item_name) > 50, false)) AS too_long
    FROM (SELECT DISTINCT item_id, item_name FROM staging
          WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM d_item WHERE item_id IS NOT NULL))
    GROUP BY item_id
)
SELECT 'd_city' AS dimension, k AS key_value, spellings, too_long FROM city WHERE spellings > 1 OR too_long
UNION ALL SELECT 'd_customer', k, spellings, too_long FROM customer WHERE spellings > 1 OR too_long
UNION ALL SELECT 'd_item', k, spellings, too_long FROM item WHERE spellings > 1 OR too_long
