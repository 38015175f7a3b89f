-- Raw status values of the current layout, one count per distinct line.
SELECT status, count(*) AS rows, coalesce(status = 'refunded', false) AS is_refund
FROM (SELECT DISTINCT file_name, line_no, status FROM order_log_inc)
GROUP BY status
