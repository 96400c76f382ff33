WITH {{silver_layer}}, {{gold_layer}},
findings(table_name, cleaned_rows, breaking_rows, repeated_key_rows) AS (
    SELECT 'customers', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, customer_id AS k FROM cleaned_customers)
    UNION ALL
    SELECT 'orders', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, order_id AS k FROM cleaned_orders)
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, order_id || '|' || order_item_id AS k FROM cleaned_order_items)
    UNION ALL
    SELECT 'order_payments', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, order_id || '|' || payment_sequential AS k FROM cleaned_order_payments)
    UNION ALL
    SELECT 'order_reviews', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, review_id AS k FROM cleaned_order_reviews)
    UNION ALL
    SELECT 'products', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, product_id AS k FROM cleaned_products)
    UNION ALL
    SELECT 'sellers', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, seller_id AS k FROM cleaned_sellers)
    UNION ALL
    SELECT 'geolocation', count(*), count(*) FILTER (breaks), count(k) - count(DISTINCT k)
    FROM (SELECT breaks, zip_code_prefix AS k FROM cleaned_geolocation)
)
SELECT table_name, row_count AS source_rows, breaking_rows, repeated_key_rows,
       if(breaking_rows + repeated_key_rows = 0, 'loaded', 'aborted') AS status,
       if(status = 'loaded', cleaned_rows, 0) AS loaded_rows
FROM findings JOIN bronze_sizes USING (table_name)
