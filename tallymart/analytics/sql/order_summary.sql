WITH {{silver_layer}}, {{gold_layer}}
SELECT order_id, customer_unique_id, status AS order_status, bought AS purchase_date, took AS delivery_days,
       coalesce(l.n, 0) AS line_count, coalesce(p.n, 0) AS payment_count, coalesce(r.n, 0) AS review_count,
       order_total, gross_profit, paid_total, average_review_score
FROM loaded_orders
LEFT JOIN (SELECT order_id, count(*) AS n, sum(amount)::DECIMAL(20, 2) AS order_total,
                  sum(profit)::DECIMAL(20, 2) AS gross_profit
           FROM loaded_lines GROUP BY 1) l USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n, sum(payment_value)::DECIMAL(20, 2) AS paid_total
           FROM loaded_payments GROUP BY 1) p USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n, avg(review_score) AS average_review_score
           FROM loaded_reviews GROUP BY 1) r USING (order_id)
