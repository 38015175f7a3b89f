-- Keys on two or more distinct lines of one file.
WITH rows AS (
    SELECT DISTINCT file_name, batch_date, line_no, uniq_id, date_time, city_id, city_name, customer_id,
           first_name, last_name, item_id, item_name, quantity, payment_amount, status
    FROM order_log_inc
    UNION
    SELECT DISTINCT file_name, batch_date, line_no, uniq_id, date_time, city_id, city_name, customer_id,
           first_name, last_name, item_id, item_name, quantity, payment_amount, NULL
    FROM order_log_inc_v1
)
SELECT file_name, uniq_id, count(DISTINCT line_no) AS lines,
       count(DISTINCT (batch_date, uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name,
                       item_id, item_name, quantity, payment_amount, status)) AS variants,
       min(line_no) AS kept_line
FROM rows WHERE uniq_id IS NOT NULL
GROUP BY file_name, uniq_id HAVING count(DISTINCT line_no) >= 2
