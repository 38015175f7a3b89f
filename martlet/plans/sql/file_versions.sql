-- Every version of every key: its snapshot row, then its winner in each accepted file.
WITH accepted AS {{accepted_lines}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, uniq_id ORDER BY line_no) AS rn FROM accepted
)
SELECT uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       CAST(round(quantity_number, 0) AS BIGINT) AS quantity,
       CAST(round(amount_number, 2) AS DECIMAL(10, 2)) AS payment_amount,
       status, batch_date, landed_at, file_name, 1 AS from_file
FROM ranked WHERE rn = 1
UNION ALL
SELECT uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity, payment_amount, status, NULL, NULL, NULL, 0
FROM user_order_log
