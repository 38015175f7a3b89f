-- Revenue by ISO weekday with the average per trading day.
SELECT CAST(isodow(fact_date) AS INTEGER) AS day_of_week, dayname(min(fact_date)) AS day_name,
       isodow(fact_date) >= 6 AS weekend, count(*) AS facts,
       CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS revenue, count(DISTINCT fact_date) AS days,
       CAST(sum(payment_amount) AS DOUBLE) / count(DISTINCT fact_date) AS revenue_per_day
FROM {{signed_facts}} AS facts GROUP BY isodow(fact_date)
