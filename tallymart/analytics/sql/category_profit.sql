WITH {{silver_layer}}, {{gold_layer}}
SELECT lower(product_category_name) AS product_category_name, sum(price)::DECIMAL(20, 2) AS net_revenue,
       sum(profit)::DECIMAL(20, 2) AS gross_profit
FROM sold GROUP BY 1
