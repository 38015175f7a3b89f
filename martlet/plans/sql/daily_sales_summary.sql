-- Per fact date: facts, distinct customers and items, revenue and refunds.
SELECT fact_date, count(*) AS facts, count(DISTINCT customer_id) AS customers, count(DISTINCT item_id) AS items,
       CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS revenue,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE payment_amount < 0), 0) AS DECIMAL(38, 2)) AS refunded,
       count(*) FILTER (WHERE payment_amount < 0) AS refund_facts
FROM {{signed_facts}} AS facts GROUP BY fact_date
