-- Per customer: first and last dates, facts, net and refunded revenue, active ISO weeks.
SELECT customer_id, min(fact_date) AS first_date, max(fact_date) AS last_date, count(*) AS facts,
       CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS net_revenue,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE payment_amount < 0), 0) AS DECIMAL(38, 2)) AS refunded,
       count(DISTINCT (isoyear(fact_date), weekofyear(fact_date))) AS active_weeks
FROM {{signed_facts}} AS facts GROUP BY customer_id
