WITH {{silver_layer}}, {{gold_layer}},
spans AS (SELECT bought, arrived, promised FROM loaded_orders WHERE arrived IS NOT NULL),
every_day AS (SELECT unnest(generate_series(min(bought), max(arrived), INTERVAL 1 DAY))::DATE AS d FROM spans)
SELECT d AS day, count(*) FILTER (bought = d) AS placed_orders, count(*) FILTER (arrived = d) AS delivered_orders,
       count(*) FILTER (arrived > d) AS open_orders, count(*) FILTER (arrived > d AND promised < d) AS overdue_orders
FROM every_day LEFT JOIN spans ON d BETWEEN bought AND arrived GROUP BY d
