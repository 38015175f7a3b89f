-- Days between consecutive purchase dates per customer (non-negative amounts).
WITH days AS (SELECT DISTINCT customer_id, fact_date FROM {{signed_facts}} AS facts WHERE payment_amount >= 0),
gaps AS (SELECT *, fact_date - lag(fact_date) OVER (PARTITION BY customer_id ORDER BY fact_date) AS gap FROM days)
SELECT customer_id, count(*) AS purchase_days,
       CAST(max(fact_date) - min(fact_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
