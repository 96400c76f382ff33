WITH {{silver_layer}}, {{gold_layer}}
SELECT coalesce(y, 'ALL') AS purchase_year, coalesce(c, 'ALL') AS category, coalesce(s, 'ALL') AS segment,
       count(*) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
       sum(price)::DECIMAL(20, 2) AS net_revenue, sum(amount)::DECIMAL(20, 2) AS total_revenue,
       sum(profit)::DECIMAL(20, 2) AS gross_profit
FROM (SELECT *, strftime(bought, '%Y') AS y, lower(product_category_name) AS c, lower(customer_segment) AS s FROM sold)
GROUP BY CUBE (y, c, s) HAVING count(*) > 0
