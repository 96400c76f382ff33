WITH {{silver_layer}}, {{gold_layer}},
persons AS (SELECT count(*) AS n FROM loaded_orders WHERE status = 'delivered' GROUP BY customer_unique_id)
SELECT if(n = 1, 'One-time', 'Repeat') AS customer_type, count(*) AS total_customers,
       ((20000 * count(*) // (SELECT count(*) FROM persons) + 1) // 2) / 100 AS percentage
FROM persons GROUP BY 1
