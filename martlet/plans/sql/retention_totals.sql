-- Totals per period and item of the rows in "labelled" (one per fact, with orders_in_week).
-- Facts fold into one row per customer first; the totals then add up customers.
SELECT period_name, period_id, item_id,
       count(*) FILTER (lone) AS new_customers_count,
       count(*) FILTER (NOT lone) AS returning_customers_count,
       count(refunds) AS refunded_customer_count,
       CAST(sum(if(lone, paid, 0)) AS DECIMAL(38, 2)) AS new_customers_revenue,
       CAST(sum(if(lone, 0, paid)) AS DECIMAL(38, 2)) AS returning_customers_revenue,
       CAST(coalesce(sum(refunds), 0) AS DECIMAL(38, 2)) AS customers_refunded
FROM (
    SELECT period_name, period_id, item_id, customer_id,
           max(orders_in_week) = 1 AS lone,
           sum(payment_amount) AS paid,
           sum(payment_amount) FILTER (payment_amount < 0) AS refunds
    FROM labelled
    GROUP BY ALL
) AS customers
GROUP BY ALL
