WITH {{silver_layer}}, {{gold_layer}}
SELECT strftime(bought, '%Y-%m') AS year_month, sum(amount)::DECIMAL(20, 2) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, total_revenue::DOUBLE / total_orders AS aov
FROM sold GROUP BY 1
