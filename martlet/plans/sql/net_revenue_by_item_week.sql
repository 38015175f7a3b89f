-- Signed revenue and quantity per item and ISO year-week.
SELECT item_id, CAST(isoyear(fact_date) AS INTEGER) AS iso_year, CAST(weekofyear(fact_date) AS INTEGER) AS iso_week,
       count(*) AS facts, CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
FROM {{signed_facts}} AS facts GROUP BY 1, 2, 3
