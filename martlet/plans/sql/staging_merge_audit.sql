-- Per accepted file with rows: keys inserted, updated and unchanged by its upsert.
WITH v AS (
    SELECT *, lag(from_file) OVER w IS NOT NULL AS seen,
           lag(ROW(date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
                   quantity, payment_amount, status)) OVER w AS prev,
           ROW(date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
               quantity, payment_amount, status) AS cur
    FROM {{file_versions}}
    WINDOW w AS (PARTITION BY uniq_id ORDER BY from_file, batch_date, landed_at, file_name)
)
SELECT file_name, batch_date, count(*) AS keys,
       count(*) FILTER (WHERE NOT seen) AS inserted,
       count(*) FILTER (WHERE seen AND cur IS DISTINCT FROM prev) AS updated,
       count(*) FILTER (WHERE seen AND cur IS NOT DISTINCT FROM prev) AS unchanged
FROM v WHERE from_file = 1
GROUP BY file_name, batch_date
