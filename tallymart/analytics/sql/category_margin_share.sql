WITH {{silver_layer}}, {{gold_layer}}
SELECT lower(product_category_name) AS category, sum(profit)::DOUBLE / sum(price)::DOUBLE AS gross_margin,
       sum(price)::DOUBLE / (SELECT sum(price) FROM sold)::DOUBLE AS revenue_share,
       sum(profit)::DOUBLE / (SELECT nullif(sum(profit), 0) FROM sold)::DOUBLE AS profit_share
FROM sold GROUP BY 1
