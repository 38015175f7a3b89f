-- The ten items with the highest signed revenue in every month.
WITH per_item AS (
    SELECT CAST(date_trunc('month', fact_date) AS DATE) AS month, item_id,
           CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS revenue
    FROM {{signed_facts}} AS facts GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, item_id) AS INTEGER) AS rank
    FROM per_item WHERE revenue IS NOT NULL
)
SELECT month, rank, item_id, revenue FROM ranked WHERE rank <= 10
