-- Staging after applying every accepted increment file in file order.
WITH accepted AS {{accepted_lines through=[[through|DATE '9999-12-31']]}},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY uniq_id
        ORDER BY batch_date DESC, landed_at DESC, file_name DESC, line_no ASC) AS rn
    FROM accepted
),
winners AS (
    SELECT uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name,
           item_id, item_name,
           CAST(round(quantity_number, 0) AS BIGINT) AS quantity,
           CAST(round(amount_number, 2) AS DECIMAL(10, 2)) AS payment_amount,
           status, batch_date
    FROM ranked WHERE rn = 1
)
SELECT * FROM winners
UNION ALL
SELECT uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name,
       item_id, item_name, quantity, payment_amount, status, CAST(NULL AS DATE)
FROM user_order_log
WHERE uniq_id NOT IN (SELECT uniq_id FROM winners)
