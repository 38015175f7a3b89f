-- Share of each month's customers with two or more facts that month.
WITH per AS (
    SELECT CAST(date_trunc('month', fact_date) AS DATE) AS month, customer_id, count(*) AS n
    FROM {{signed_facts}} AS facts GROUP BY 1, 2
)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM per GROUP BY month
