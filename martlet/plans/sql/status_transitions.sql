-- How statuses moved from a key's first version to its final one.
WITH v AS (
    SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY uniq_id) AS versions
    FROM {{file_versions}}
    WINDOW w AS (PARTITION BY uniq_id ORDER BY from_file, batch_date, landed_at, file_name)
)
SELECT f.status AS first_status, l.status AS final_status, count(*) AS keys
FROM v f JOIN v l ON f.uniq_id = l.uniq_id AND l.pos = l.versions
WHERE f.pos = 1 AND f.versions >= 2
GROUP BY f.status, l.status
