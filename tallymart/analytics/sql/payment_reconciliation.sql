WITH {{silver_layer}}, {{gold_layer}}
SELECT order_id, order_total, paid_total,
       (coalesce(paid_total, 0) - coalesce(order_total, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN paid_total IS NULL THEN 'no_payments' WHEN order_total IS NULL THEN 'no_lines'
            WHEN paid_total < order_total THEN 'underpaid' ELSE 'overpaid' END AS problem
FROM (SELECT order_id, sum(amount)::DECIMAL(20, 2) AS order_total FROM loaded_lines GROUP BY 1)
FULL JOIN (SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS paid_total FROM loaded_payments GROUP BY 1)
    USING (order_id)
WHERE (abs(paid_total - order_total) <= 0.01) IS NOT TRUE
