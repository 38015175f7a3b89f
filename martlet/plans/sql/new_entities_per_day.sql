-- Keys first seen on each business day that has an accepted file.
WITH accepted AS {{accepted_lines}},
bad AS (
    SELECT DISTINCT file_name FROM increment_files
    WHERE file_name NOT IN (SELECT file_name FROM accepted)
      AND file_name IN (SELECT file_name FROM order_log_inc UNION SELECT file_name FROM order_log_inc_v1)
),
days AS (SELECT DISTINCT batch_date FROM increment_files WHERE file_name NOT IN (SELECT file_name FROM bad)),
c AS (SELECT city_id, min(batch_date) AS d FROM accepted WHERE city_id NOT IN (SELECT city_id FROM user_order_log) GROUP BY city_id),
u AS (SELECT customer_id, min(batch_date) AS d FROM accepted WHERE customer_id NOT IN (SELECT customer_id FROM user_order_log) GROUP BY customer_id),
i AS (SELECT item_id, min(batch_date) AS d FROM accepted WHERE item_id NOT IN (SELECT item_id FROM user_order_log) GROUP BY item_id)
SELECT batch_date,
       (SELECT count(*) FROM c WHERE d = days.batch_date) AS new_cities,
       (SELECT count(*) FROM u WHERE d = days.batch_date) AS new_customers,
       (SELECT count(*) FROM i WHERE d = days.batch_date) AS new_items
FROM days
