-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}},
persons AS (
    SELECT customer_unique_id, count(*) AS n FROM valid_orders JOIN valid_customers USING (customer_id)
    WHERE lower(order_status) = 'delivered' GROUP BY ALL
)
SELECT * EXCLUDE (customer_city, customer_state, n),
       if(n IS NULL, 'Unknown', if(n > 1, 'Repeat', 'One-time')) AS customer_type
FROM valid_customers LEFT JOIN persons USING (customer_unique_id)
