WITH {{silver_layer}}, {{gold_layer}}
SELECT date_role, strftime(d, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
       sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT order_id, amount, unnest(['purchase', 'approval', 'carrier', 'delivery', 'estimate']) AS date_role,
             unnest([bought, approved, shipped, arrived, promised]) AS d
      FROM sold)
WHERE d IS NOT NULL GROUP BY 1, 2
