-- Signed revenue, facts and refund facts per city and month.
SELECT city_id, CAST(date_trunc('month', fact_date) AS DATE) AS month, count(*) AS facts,
       CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS revenue,
       count(*) FILTER (WHERE payment_amount < 0) AS refund_facts
FROM {{signed_facts}} AS facts GROUP BY 1, 2
