-- Facts per sale month in the staging of each month's last delivery day.
WITH closing AS (
    SELECT max(batch_date) AS day FROM increment_files GROUP BY date_trunc('month', batch_date)
), known AS (
    SELECT CAST(date_trunc('month', s.date_time) AS DATE) AS sales_month,
           CAST(date_trunc('month', s.day) AS DATE) AS known_month,
           CASE WHEN s.status = 'refunded' THEN -s.payment_amount ELSE s.payment_amount END AS amount
    FROM {{staging_by_day}} AS s SEMI JOIN closing USING (day)
), totals AS (
    SELECT sales_month, known_month, count(*) AS facts,
           coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds, sum(amount) AS revenue
    FROM known GROUP BY ALL
)
SELECT sales_month, known_month, facts, CAST(refunds AS DECIMAL(38, 2)) AS refunds,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY sales_month ORDER BY known_month) AS DECIMAL(38, 2)) AS change
FROM totals
