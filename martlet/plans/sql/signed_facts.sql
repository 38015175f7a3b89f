-- One signed fact per staging row (no surrogate id), refunds negative.
SELECT uniq_id,
       CAST(date_time AS DATE) AS fact_date,
       CAST(strftime(CAST(date_time AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
       item_id, customer_id, city_id, quantity,
       CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS payment_amount
FROM {{stage_increments}} AS staging
