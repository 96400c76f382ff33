WITH {{silver_layer}}, {{gold_layer}}
SELECT lower(customer_segment) AS customer_segment, sum(price)::DECIMAL(20, 2) AS net_revenue, count(*) AS units_sold,
       sum(amount)::DOUBLE / count(DISTINCT order_id) AS aov
FROM sold GROUP BY 1
