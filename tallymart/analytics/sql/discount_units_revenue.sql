WITH {{silver_layer}}, {{gold_layer}}
SELECT discount_rate, count(*) AS units_sold, sum(price)::DECIMAL(20, 2) AS net_revenue FROM sold GROUP BY 1
