-- Per business day: landed events older than the day before, or not before the day.
WITH lines AS (
    SELECT DISTINCT file_name, line_no, batch_date, date_time FROM (
        SELECT file_name, line_no, batch_date, date_time FROM order_log_inc
        UNION ALL SELECT file_name, line_no, batch_date, date_time FROM order_log_inc_v1)
    WHERE date_time IS NOT NULL
)
SELECT batch_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(date_time AS DATE) < batch_date - 1) AS late_rows,
       count(*) FILTER (WHERE CAST(date_time AS DATE) >= batch_date) AS future_rows,
       CAST(max(batch_date - CAST(date_time AS DATE)) AS INTEGER) AS max_lag_days
FROM lines GROUP BY batch_date
