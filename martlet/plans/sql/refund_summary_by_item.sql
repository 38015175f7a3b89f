-- Refund count, amount and share per item.
SELECT item_id, count(*) AS facts, count(*) FILTER (WHERE payment_amount < 0) AS refund_facts,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE payment_amount < 0), 0) AS DECIMAL(38, 2)) AS refunded,
       CAST(count(*) FILTER (WHERE payment_amount < 0) AS DOUBLE) / count(*) AS refund_rate
FROM {{signed_facts}} AS facts GROUP BY item_id
