-- Revenue per fact city, named by the city dimension after new cities are added.
WITH facts AS {{signed_facts}},
staging AS {{stage_increments}},
new_cities AS (
    SELECT DISTINCT city_id, city_name FROM staging
    WHERE city_id NOT IN (SELECT city_id FROM d_city WHERE city_id IS NOT NULL)
),
cities AS (SELECT city_id, city_name FROM d_city WHERE city_id IS NOT NULL UNION ALL SELECT * FROM new_cities)
SELECT f.city_id, c.city_name, count(*) AS facts, CAST(sum(f.payment_amount) AS DECIMAL(38, 2)) AS revenue
FROM facts f LEFT JOIN cities c USING (city_id)
GROUP BY f.city_id, c.city_name
