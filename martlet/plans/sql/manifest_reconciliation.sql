-- Each file of the manifest or the landed tables, with how they agree.
WITH rows AS (
    SELECT file_name, line_no, batch_date, 'v2' AS t FROM order_log_inc
    UNION ALL SELECT file_name, line_no, batch_date, 'v1' FROM order_log_inc_v1
),
landed AS (
    SELECT file_name, count(DISTINCT line_no) AS lines, count(*) AS delivered_rows,
           bool_or(t = 'v2') AS in_v2, bool_or(t = 'v1') AS in_v1,
           min(batch_date) AS lo, max(batch_date) AS hi
    FROM rows GROUP BY file_name
),
names AS (SELECT file_name FROM increment_files UNION SELECT file_name FROM landed)
SELECT n.file_name,
       m.file_name IS NOT NULL AS in_manifest,
       m.layout,
       CASE WHEN l.in_v2 AND l.in_v1 THEN 'both' WHEN l.in_v2 THEN 'v2' WHEN l.in_v1 THEN 'v1' END AS landed_in,
       coalesce(l.lines, 0) AS lines,
       coalesce(l.delivered_rows, 0) AS delivered_rows,
       CASE WHEN m.file_name IS NOT NULL AND l.file_name IS NOT NULL
            THEN l.lo = m.batch_date AND l.hi = m.batch_date END AS dates_match
FROM names n
LEFT JOIN increment_files m ON m.file_name = n.file_name
LEFT JOIN landed l ON l.file_name = n.file_name
