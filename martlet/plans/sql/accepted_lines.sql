-- Cleaned rows of accepted increment files, dated by the manifest.
WITH landed AS (
    SELECT file_name, line_no, uniq_id, date_time, city_id, city_name, customer_id,
           first_name, last_name, item_id, item_name, quantity, payment_amount,
           status, TRUE AS has_status
    FROM order_log_inc
    UNION ALL
    SELECT file_name, line_no, uniq_id, date_time, city_id, city_name, customer_id,
           first_name, last_name, item_id, item_name, quantity, payment_amount,
           NULL, FALSE
    FROM order_log_inc_v1
),
cleaned AS (
    SELECT file_name, line_no,
           NULLIF(uniq_id, '') AS uniq_id, date_time, city_id,
           NULLIF(city_name, '') AS city_name, customer_id,
           NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
           item_id, NULLIF(item_name, '') AS item_name,
           NULLIF(quantity, '') AS quantity_text,
           NULLIF(payment_amount, '') AS amount_text,
           CASE WHEN has_status THEN NULLIF(status, '') ELSE 'shipped' END AS status
    FROM landed
),
typed AS (
    SELECT *,
           TRY_CAST(quantity_text AS DECIMAL(38, 18)) AS quantity_number,
           TRY_CAST(amount_text AS DECIMAL(38, 18)) AS amount_number
    FROM cleaned
),
bad_files AS (
    SELECT DISTINCT file_name FROM typed
    WHERE uniq_id IS NULL OR date_time IS NULL OR city_id IS NULL
       OR customer_id IS NULL OR item_id IS NULL
       OR length(uniq_id) > 32
       OR length(city_name) > 100 OR length(first_name) > 100
       OR length(last_name) > 100 OR length(item_name) > 100
       OR length(status) > 10
       OR (quantity_text IS NOT NULL AND quantity_number IS NULL)
       OR (amount_text IS NOT NULL AND amount_number IS NULL)
       OR abs(round(amount_number, 2)) >= 100000000
),
accepted AS (
    SELECT t.*, f.batch_date, f.landed_at
    FROM typed t JOIN increment_files f ON t.file_name = f.file_name
    WHERE t.file_name NOT IN (SELECT file_name FROM bad_files)
      AND f.batch_date <= [[through|DATE '9999-12-31']]
)
SELECT * FROM accepted
