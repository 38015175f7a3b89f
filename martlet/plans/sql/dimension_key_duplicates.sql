-- Values of a dimension's id or natural key held by several rows.
SELECT 'd_city' AS dimension, 'id' AS key_column, id AS value, count(*) AS rows FROM d_city WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'd_city', 'city_id', city_id, count(*) FROM d_city WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1
UNION ALL SELECT 'd_customer', 'id', id, count(*) FROM d_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'd_customer', 'customer_id', customer_id, count(*) FROM d_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'd_item', 'id', id, count(*) FROM d_item WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'd_item', 'item_id', item_id, count(*) FROM d_item WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
