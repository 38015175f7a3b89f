-- Per ISO week number: fact total against the report's new plus returning revenue.
WITH facts AS {{signed_facts}},
report AS {{customer_retention}},
per_week AS (
    SELECT CAST(weekofyear(fact_date) AS INTEGER) AS period_id, count(*) AS facts,
           CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(38, 2)) AS fact_total
    FROM facts GROUP BY 1
),
reported AS (
    SELECT period_id, CAST(sum(coalesce(new_customers_revenue, 0) + coalesce(returning_customers_revenue, 0)) AS DECIMAL(38, 2)) AS report_total
    FROM report GROUP BY period_id
)
SELECT p.period_id, p.facts, p.fact_total, coalesce(r.report_total, 0) AS report_total,
       p.fact_total = coalesce(r.report_total, 0) AS matches
FROM per_week p LEFT JOIN reported r USING (period_id)
