WITH {{silver_layer}}
SELECT order_id, order_total, paid_total,
       CASE WHEN paid_total IS NULL THEN 'no_payments' WHEN order_total IS NULL THEN 'no_lines'
            WHEN paid_total < order_total THEN 'underpaid' ELSE 'overpaid' END AS problem
FROM (SELECT order_id, sum(price + freight_value)::DECIMAL(20, 2) AS order_total FROM valid_order_items GROUP BY 1)
FULL JOIN (SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS paid_total FROM valid_order_payments GROUP BY 1)
    USING (order_id)
WHERE (abs(paid_total - order_total) <= 0.01) IS NOT TRUE
