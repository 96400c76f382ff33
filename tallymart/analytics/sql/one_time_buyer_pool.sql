WITH {{silver_layer}}, {{gold_layer}},
only_orders AS (
    SELECT * FROM loaded_orders WHERE status = 'delivered' QUALIFY count(*) OVER (PARTITION BY customer_unique_id) = 1
)
SELECT customer_unique_id, order_id, bought AS purchase_date, lower(customer_segment) AS segment,
       ((SELECT max(bought) FROM loaded_orders) - bought)::INT AS days_since,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM sold WHERE order_id = o.order_id) AS order_total,
       (SELECT lower(product_category_name) FROM sold WHERE order_id = o.order_id
        GROUP BY 1 ORDER BY sum(price) DESC, 1 LIMIT 1) AS main_category,
       (SELECT count(*) FROM loaded_orders WHERE customer_unique_id = o.customer_unique_id AND status = 'canceled')
           AS canceled_orders
FROM only_orders o
