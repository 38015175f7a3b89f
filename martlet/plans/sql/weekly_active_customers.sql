-- Active, first-time and returning customers per ISO year-week.
WITH facts AS {{signed_facts}},
firsts AS (SELECT customer_id, min(fact_date) AS first_date FROM facts GROUP BY customer_id),
weeks AS (
    SELECT DISTINCT CAST(isoyear(fact_date) AS INTEGER) AS iso_year, CAST(weekofyear(fact_date) AS INTEGER) AS iso_week, customer_id
    FROM facts
)
SELECT w.iso_year, w.iso_week, count(*) AS active,
       count(*) FILTER (WHERE isoyear(f.first_date) = w.iso_year AND weekofyear(f.first_date) = w.iso_week) AS first_timers,
       count(*) - count(*) FILTER (WHERE isoyear(f.first_date) = w.iso_year AND weekofyear(f.first_date) = w.iso_week) AS returning
FROM weeks w JOIN firsts f USING (customer_id)
GROUP BY w.iso_year, w.iso_week
