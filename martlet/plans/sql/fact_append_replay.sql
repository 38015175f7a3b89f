-- Facts after each day when every day appends all of that day's staging.
WITH per_day AS (
    SELECT day, count(*) AS n,
           sum(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS total,
           count(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS known
    FROM {{staging_by_day}} AS s GROUP BY day
)
SELECT day AS batch_date, sum(n) OVER w AS fact_rows,
       CASE WHEN sum(known) OVER w > 0 THEN CAST(sum(total) OVER w AS DECIMAL(38, 2)) END AS fact_total
FROM per_day WINDOW w AS (ORDER BY day)
