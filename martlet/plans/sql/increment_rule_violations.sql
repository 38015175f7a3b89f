-- Every (file, line, rule) broken by a landed row.
WITH landed AS (
    SELECT file_name, batch_date, line_no, NULLIF(uniq_id, '') AS uniq_id, date_time, city_id, customer_id, item_id,
           NULLIF(city_name, '') AS city_name, NULLIF(first_name, '') AS first_name,
           NULLIF(last_name, '') AS last_name, NULLIF(item_name, '') AS item_name,
           NULLIF(quantity, '') AS q, NULLIF(payment_amount, '') AS a, NULLIF(status, '') AS status
    FROM order_log_inc
    UNION ALL
    SELECT file_name, batch_date, line_no, NULLIF(uniq_id, ''), date_time, city_id, customer_id, item_id,
           NULLIF(city_name, ''), NULLIF(first_name, ''), NULLIF(last_name, ''), NULLIF(item_name, ''),
           NULLIF(quantity, ''), NULLIF(payment_amount, ''), 'shipped'
    FROM order_log_inc_v1
),
checks AS (
    SELECT file_name, batch_date, line_no, 'missing_uniq_id' AS rule FROM landed WHERE uniq_id IS NULL
    UNION ALL SELECT file_name, batch_date, line_no, 'missing_date_time' FROM landed WHERE date_time IS NULL
    UNION ALL SELECT file_name, batch_date, line_no, 'missing_city_id' FROM landed WHERE city_id IS NULL
    UNION ALL SELECT file_name, batch_date, line_no, 'missing_customer_id' FROM landed WHERE customer_id IS NULL
    UNION ALL SELECT file_name, batch_date, line_no, 'missing_item_id' FROM landed WHERE item_id IS NULL
    UNION ALL SELECT file_name, batch_date, line_no, 'uniq_id_too_long' FROM landed WHERE length(uniq_id) > 32
    UNION ALL SELECT file_name, batch_date, line_no, 'name_too_long' FROM landed
        WHERE length(city_name) > 100 OR length(first_name) > 100 OR length(last_name) > 100 OR length(item_name) > 100
    UNION ALL SELECT file_name, batch_date, line_no, 'status_too_long' FROM landed WHERE length(status) > 10
    UNION ALL SELECT file_name, batch_date, line_no, 'bad_quantity' FROM landed
        WHERE q IS NOT NULL AND TRY_CAST(q AS DECIMAL(38, 18)) IS NULL
    UNION ALL SELECT file_name, batch_date, line_no, 'bad_amount' FROM landed
        WHERE a IS NOT NULL AND TRY_CAST(a AS DECIMAL(38, 18)) IS NULL
    UNION ALL SELECT file_name, batch_date, line_no, 'amount_out_of_range' FROM landed
        WHERE abs(round(TRY_CAST(a AS DECIMAL(38, 18)), 2)) >= 100000000
)
SELECT DISTINCT file_name, batch_date, line_no, rule FROM checks
