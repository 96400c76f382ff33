WITH {{silver_layer}}, {{gold_layer}}
SELECT coalesce(upper(geolocation_state), 'unknown') AS state, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers, sum(price)::DECIMAL(20, 2) AS net_revenue,
       sum(price)::DOUBLE / (SELECT sum(price) FROM sold)::DOUBLE AS revenue_share
FROM sold LEFT JOIN valid_geolocation ON zip_code_prefix = customer_zip_code_prefix GROUP BY 1
