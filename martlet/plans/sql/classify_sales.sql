-- Each fact with its ISO week number, day label, weekly order count and class.
WITH facts AS {{signed_facts}},
labelled AS (
    SELECT *, CAST(weekofyear(fact_date) AS INTEGER) AS period_id,
           printf('%d-W%02d-%d', isoyear(fact_date), weekofyear(fact_date), isodow(fact_date)) AS period_name
    FROM facts
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, period_id) AS orders_in_week
    FROM labelled
)
SELECT uniq_id, customer_id, item_id, payment_amount, period_id, period_name, orders_in_week,
       CASE WHEN orders_in_week = 1 THEN 'new' ELSE 'returning' END AS customer_group,
       CASE WHEN payment_amount < 0 THEN 'refunded' END AS refund_flag
FROM counted
