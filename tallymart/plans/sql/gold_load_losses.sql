WITH {{silver_layer}}, {{gold_layer}}
SELECT 'products' AS table_name, product_id AS key_value, 'null_attribute' AS reason
FROM valid_products ANTI JOIN loaded_products USING (product_id)
UNION ALL
SELECT 'sellers', seller_id, 'null_attribute' FROM valid_sellers ANTI JOIN loaded_sellers USING (seller_id)
UNION ALL
SELECT 'orders', order_id, if(order_id IN (SELECT order_id FROM hub), 'customer', 'date')
FROM valid_orders ANTI JOIN loaded_orders USING (order_id)
UNION ALL
SELECT 'order_items', order_id || '|' || order_item_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM loaded_orders) THEN 'order'
            WHEN product_id NOT IN (SELECT product_id FROM loaded_products) THEN 'product'
            WHEN seller_id NOT IN (SELECT seller_id FROM loaded_sellers) THEN 'seller' ELSE 'date' END
FROM valid_order_items ANTI JOIN loaded_lines USING (order_id, order_item_id)
UNION ALL
SELECT 'order_payments', order_id || '|' || payment_sequential, 'order'
FROM valid_order_payments ANTI JOIN loaded_payments USING (order_id, payment_sequential)
UNION ALL
SELECT 'order_reviews', review_id, if(order_id IN (SELECT order_id FROM loaded_orders), 'date', 'order')
FROM valid_order_reviews ANTI JOIN loaded_reviews USING (review_id)
