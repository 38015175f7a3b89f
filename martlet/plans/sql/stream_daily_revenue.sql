-- Per event date over final staging: rows and signed revenue.
SELECT CAST(date_time AS DATE) AS event_date, count(*) AS facts,
       CAST(sum(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS DECIMAL(38, 2)) AS revenue
FROM {{stage_increments}} AS staging GROUP BY 1
