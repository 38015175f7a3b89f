-- Retention per ISO year-week and item, classes by ISO year and week.
WITH weeks AS (
    SELECT *, CAST(weekofyear(fact_date) AS INTEGER) AS period_id, strftime(fact_date, '%G-W%V') AS period_name
    FROM {{signed_facts}} AS facts
),
labelled AS (SELECT *, count(*) OVER (PARTITION BY customer_id, period_name) AS orders_in_week FROM weeks)
SELECT * FROM {{retention_totals}} AS report
