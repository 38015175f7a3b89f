-- Facts whose item, customer or city is missing from the stored dimensions.
WITH facts AS {{signed_facts}}
SELECT uniq_id, 'd_item' AS dimension, item_id AS key_value FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM d_item d WHERE d.item_id = f.item_id)
UNION ALL SELECT uniq_id, 'd_customer', customer_id FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT uniq_id, 'd_city', city_id FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM d_city d WHERE d.city_id = f.city_id)
