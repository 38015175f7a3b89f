-- The names each customer has had, by business day; NULL stands for the snapshot.
WITH kept AS (
    SELECT customer_id, batch_date, landed_at, file_name, line_no, date_time, uniq_id, first_name, last_name
    FROM {{accepted_lines}}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, uniq_id)
    UNION ALL
    SELECT customer_id, NULL, NULL, NULL, NULL, date_time, uniq_id, first_name, last_name FROM user_order_log
),
day_names AS (
    SELECT customer_id, batch_date, trim(first_name) AS first_name, trim(last_name) AS last_name
    FROM kept
    WHERE trim(first_name) <> '' AND trim(last_name) <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date
                               ORDER BY landed_at DESC, file_name DESC, line_no DESC, date_time DESC, uniq_id DESC) = 1
),
changes AS (
    SELECT * FROM day_names
    QUALIFY (lower(first_name), lower(last_name)) IS DISTINCT FROM lag((lower(first_name), lower(last_name)))
            OVER (PARTITION BY customer_id ORDER BY batch_date NULLS FIRST)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name,
       batch_date AS valid_from, lead(batch_date) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date NULLS FIRST)
