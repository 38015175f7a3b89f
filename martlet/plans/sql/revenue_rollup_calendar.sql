-- Revenue over the calendar hierarchy: total, years, quarters, months.
WITH facts AS {{signed_facts}}
SELECT 'total' AS level, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS quarter, CAST(NULL AS INTEGER) AS month,
       count(*) AS facts, CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS revenue FROM facts
UNION ALL SELECT 'year', year(fact_date), NULL, NULL, count(*), CAST(sum(payment_amount) AS DECIMAL(38, 2)) FROM facts GROUP BY 2
UNION ALL SELECT 'quarter', year(fact_date), quarter(fact_date), NULL, count(*), CAST(sum(payment_amount) AS DECIMAL(38, 2)) FROM facts GROUP BY 2, 3
UNION ALL SELECT 'month', year(fact_date), quarter(fact_date), month(fact_date), count(*), CAST(sum(payment_amount) AS DECIMAL(38, 2)) FROM facts GROUP BY 2, 3, 4
