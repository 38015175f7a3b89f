-- Refund share of facts per city and month.
SELECT city_id, CAST(date_trunc('month', fact_date) AS DATE) AS month, count(*) AS facts,
       count(*) FILTER (WHERE payment_amount < 0) AS refund_facts,
       CAST(count(*) FILTER (WHERE payment_amount < 0) AS DOUBLE) / count(*) AS refund_rate
FROM {{signed_facts}} AS facts GROUP BY 1, 2
