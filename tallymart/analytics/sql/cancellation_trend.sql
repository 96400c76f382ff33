WITH {{silver_layer}}, {{gold_layer}},
years AS (
    SELECT year(bought)::INT AS year, sum(total)::DECIMAL(20, 2) AS order_value,
           sum(if(status = 'canceled', total, 0))::DECIMAL(20, 2) AS canceled_value,
           canceled_value::DOUBLE / order_value::DOUBLE AS canceled_share,
           avg((status = 'canceled')::INT) AS cancel_rate,
           avg(total) FILTER (status = 'canceled') / avg(total) AS size_ratio
    FROM (SELECT order_id, bought, status, sum(amount) AS total FROM loaded_lines GROUP BY ALL) GROUP BY 1
)
SELECT y.*, y.canceled_share - e.canceled_share AS share_change,
       (50 * (y.canceled_value * e.order_value - e.canceled_value * y.order_value) > y.order_value * e.order_value)
           IS TRUE AS alert
FROM years y LEFT JOIN years e ON e.year = y.year - 1
