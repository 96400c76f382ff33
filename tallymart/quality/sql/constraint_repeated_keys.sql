WITH {{silver_layer}},
keyed(table_name, key_value, content) AS (
    SELECT 'customers', customer_id, dense_rank() OVER (ORDER BY r)
    FROM cleaned_customers r
    UNION ALL
    SELECT 'orders', order_id, dense_rank() OVER (ORDER BY r)
    FROM cleaned_orders r
    UNION ALL
    SELECT 'order_items', order_id || '|' || order_item_id, dense_rank() OVER (ORDER BY r)
    FROM cleaned_order_items r
    UNION ALL
    SELECT 'order_payments', order_id || '|' || payment_sequential, dense_rank() OVER (ORDER BY r)
    FROM cleaned_order_payments r
    UNION ALL
    SELECT 'order_reviews', review_id, dense_rank() OVER (ORDER BY r)
    FROM cleaned_order_reviews r
    UNION ALL
    SELECT 'products', product_id, dense_rank() OVER (ORDER BY r)
    FROM cleaned_products r
    UNION ALL
    SELECT 'sellers', seller_id, dense_rank() OVER (ORDER BY r)
    FROM cleaned_sellers r
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions,
       if(versions = 1, 'copies', 'conflict') AS kind
FROM keyed WHERE key_value IS NOT NULL GROUP BY table_name, key_value HAVING count(*) > 1
