-- Files with some line number on more than one row.
WITH per_line AS (
    SELECT file_name, line_no, count(*) AS n FROM (
        SELECT file_name, line_no FROM order_log_inc UNION ALL SELECT file_name, line_no FROM order_log_inc_v1)
    GROUP BY file_name, line_no
)
SELECT file_name, sum(n) AS rows, count(*) AS lines, count(*) FILTER (WHERE n >= 2) AS repeated_lines
FROM per_line GROUP BY file_name HAVING count(*) FILTER (WHERE n >= 2) > 0
