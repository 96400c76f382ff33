WITH {{silver_layer}}, {{gold_layer}},
persons AS (SELECT count(*) AS n FROM loaded_orders WHERE status = 'delivered' GROUP BY customer_unique_id)
SELECT coalesce(sum(price), 0)::DECIMAL(20, 2) AS net_revenue,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(sum(profit), 0)::DECIMAL(20, 2) AS gross_profit,
       sum(profit)::DOUBLE / sum(price)::DOUBLE AS gross_margin, sum(amount)::DOUBLE / count(DISTINCT order_id) AS aov,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM persons) AS delivered_orders,
       (SELECT count(*) FROM persons) AS customers, (SELECT avg((n > 1)::INT) FROM persons) AS repeat_rate,
       (SELECT avg(n) FROM persons) AS orders_per_customer, (SELECT avg(1 - late) FROM loaded_orders) AS on_time_rate,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM loaded_lines WHERE status = 'canceled') AS canceled_value,
       (SELECT coalesce(sum(payment_value), 0)::DECIMAL(20, 2) FROM loaded_payments) AS payment_value
FROM sold
