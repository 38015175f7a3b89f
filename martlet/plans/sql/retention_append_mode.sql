-- Retention over facts that every day re-appends from all of staging.
WITH appended AS (
    SELECT customer_id, item_id, CAST(date_time AS DATE) AS fact_date,
           if(coalesce(status, '') = 'refunded', -1, 1) * payment_amount AS payment_amount
    FROM {{staging_by_day}} AS s
),
labelled AS (
    SELECT *, CAST(weekofyear(fact_date) AS INTEGER) AS period_id, strftime(fact_date, '%G-W%V-%u') AS period_name,
           count(*) OVER (PARTITION BY customer_id, weekofyear(fact_date)) AS orders_in_week
    FROM appended
)
SELECT * FROM {{retention_totals}} AS report
