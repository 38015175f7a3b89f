-- Customers with two or more distinct cities in staging.
WITH staging AS {{stage_increments}},
per_city AS (SELECT customer_id, city_id, count(*) AS n FROM staging GROUP BY customer_id, city_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, city_id) AS r
    FROM per_city WHERE city_id IS NOT NULL
)
SELECT p.customer_id, count(p.city_id) AS cities, max(p.city_id) AS max_city_id,
       (SELECT city_id FROM ranked WHERE ranked.customer_id = p.customer_id AND r = 1) AS top_city_id,
       sum(p.n) AS rows
FROM per_city p GROUP BY p.customer_id HAVING count(p.city_id) >= 2
