WITH {{silver_layer}}, {{gold_layer}},
months AS (
    SELECT year(bought)::INT AS year, month(bought)::INT AS month, count(DISTINCT order_id) AS orders,
           sum(amount)::DECIMAL(20, 2) AS total_revenue
    FROM sold GROUP BY 1, 2
)
SELECT m.*, m.orders / avg(m.orders) OVER (PARTITION BY m.year) AS volume_index,
       m.total_revenue::DOUBLE / earlier.total_revenue::DOUBLE - 1 AS revenue_growth
FROM months m LEFT JOIN months earlier ON earlier.year = m.year - 1 AND earlier.month = m.month
