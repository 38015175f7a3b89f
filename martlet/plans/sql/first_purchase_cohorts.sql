-- Monthly cohorts by first purchase: size, active customers and revenue per later month.
WITH facts AS {{signed_facts}},
cohort AS (SELECT customer_id, CAST(date_trunc('month', min(fact_date)) AS DATE) AS cohort_month FROM facts GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
activity AS (
    SELECT c.cohort_month,
           CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', f.fact_date) AS DATE)) AS INTEGER) AS months_since,
           count(DISTINCT f.customer_id) AS active,
           CAST(sum(f.payment_amount) AS DECIMAL(38, 2)) AS revenue
    FROM facts f JOIN cohort c USING (customer_id)
    GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active, a.revenue
FROM activity a JOIN sizes s USING (cohort_month)
