-- The hundred customers with the highest signed revenue.
WITH per_customer AS (
    SELECT customer_id, CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS revenue, count(*) AS facts
    FROM {{signed_facts}} AS facts GROUP BY customer_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank
    FROM per_customer WHERE revenue IS NOT NULL
)
SELECT rank, customer_id, revenue, facts FROM ranked WHERE rank <= 100
