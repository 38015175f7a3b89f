-- Keys whose final status is a refund after an earlier non-refund version.
WITH v AS (
    SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY uniq_id) AS versions,
           coalesce(status = 'refunded', false) AS is_refund
    FROM {{file_versions}}
    WINDOW w AS (PARTITION BY uniq_id ORDER BY from_file, batch_date, landed_at, file_name)
),
sale AS (
    SELECT uniq_id, max(pos) AS sale_pos FROM v WHERE NOT is_refund GROUP BY uniq_id
),
final AS (SELECT uniq_id FROM v WHERE pos = versions AND is_refund)
SELECT s.uniq_id, sv.batch_date AS sale_batch, r.batch_date AS refund_batch,
       CAST(r.batch_date - sv.batch_date AS INTEGER) AS lag_days
FROM sale s
JOIN final USING (uniq_id)
JOIN v sv ON sv.uniq_id = s.uniq_id AND sv.pos = s.sale_pos
JOIN v r ON r.uniq_id = s.uniq_id
    AND r.pos = (SELECT min(pos) FROM v x WHERE x.uniq_id = s.uniq_id AND x.is_refund AND x.pos > s.sale_pos)
