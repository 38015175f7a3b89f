-- Staging at the end of every business day: one row per (day, key).
WITH v AS {{file_versions}},
days AS (SELECT DISTINCT batch_date AS day FROM increment_files),
candidates AS (
    SELECT days.day, v.*,
           row_number() OVER (PARTITION BY days.day, v.uniq_id
                              ORDER BY v.from_file DESC, v.batch_date DESC, v.landed_at DESC, v.file_name DESC) AS rn
    FROM days JOIN v ON v.batch_date IS NULL OR v.batch_date <= days.day
)
SELECT * EXCLUDE (rn) FROM candidates WHERE rn = 1
