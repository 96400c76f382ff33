WITH {{silver_layer}}, {{gold_layer}}
SELECT product_id, row_number() OVER (ORDER BY sum(price) DESC, product_id)::INT AS position, product_name,
       sum(price)::DECIMAL(20, 2) AS net_revenue
FROM sold GROUP BY product_id, product_name QUALIFY position <= 10
