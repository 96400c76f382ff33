WITH {{silver_layer}}, {{gold_layer}},
findings(table_name, distinct_rows, breaking_rows) AS (
    SELECT 'customers', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_customers)
    UNION ALL
    SELECT 'orders', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_orders)
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_order_items)
    UNION ALL
    SELECT 'order_payments', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_order_payments)
    UNION ALL
    SELECT 'order_reviews', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_order_reviews)
    UNION ALL
    SELECT 'products', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_products)
    UNION ALL
    SELECT 'sellers', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_sellers)
    UNION ALL
    SELECT 'geolocation', count(*), count(*) FILTER (breaks) FROM (SELECT DISTINCT * FROM cleaned_geolocation)
)
SELECT table_name, b.row_count AS source_rows, b.row_count - distinct_rows AS merged_rows, breaking_rows,
       distinct_rows - breaking_rows - s.row_count AS clashing_rows, s.row_count AS valid_rows
FROM findings JOIN bronze_sizes b USING (table_name) JOIN silver_sizes s USING (table_name)
