-- Rejected files per broken rule, with the number of lines breaking it.
SELECT v.file_name, m.batch_date, v.rule, count(*) AS bad_lines
FROM {{increment_rule_violations}} AS v
JOIN increment_files m ON m.file_name = v.file_name
GROUP BY v.file_name, m.batch_date, v.rule
