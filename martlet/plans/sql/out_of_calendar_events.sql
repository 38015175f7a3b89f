-- Staged events dated outside 1970-01-01 .. 2049-12-31.
SELECT uniq_id, date_time, batch_date FROM {{stage_increments}} AS staging
WHERE CAST(date_time AS DATE) < DATE '1970-01-01' OR CAST(date_time AS DATE) > DATE '2049-12-31'
