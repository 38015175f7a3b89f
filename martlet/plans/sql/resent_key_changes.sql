-- Keys with several versions and what changed between the first and the last.
WITH v AS (
    SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY uniq_id) AS versions
    FROM {{file_versions}}
    WINDOW w AS (PARTITION BY uniq_id ORDER BY from_file, batch_date, landed_at, file_name)
)
SELECT f.uniq_id, f.versions,
       (SELECT min(batch_date) FROM v x WHERE x.uniq_id = f.uniq_id) AS first_batch,
       l.batch_date AS last_batch,
       f.payment_amount IS DISTINCT FROM l.payment_amount AS amount_changed,
       f.status IS DISTINCT FROM l.status AS status_changed,
       f.quantity IS DISTINCT FROM l.quantity AS quantity_changed
FROM v f JOIN v l ON f.uniq_id = l.uniq_id AND l.pos = l.versions
WHERE f.pos = 1 AND f.versions >= 2
