WITH {{silver_layer}},
-- The length of every value; -1 stands for null.
lengths(table_name, column_name, size) AS (
    SELECT 'customers', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_customers) ON *)
    UNION ALL
    SELECT 'orders', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_orders) ON *)
    UNION ALL
    SELECT 'order_items', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_order_items) ON *)
    UNION ALL
    SELECT 'order_payments', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_order_payments) ON *)
    UNION ALL
    SELECT 'order_reviews', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_order_reviews) ON *)
    UNION ALL
    SELECT 'products', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_products) ON *)
    UNION ALL
    SELECT 'sellers', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_sellers) ON *)
    UNION ALL
    SELECT 'geolocation', * FROM (
        UNPIVOT (SELECT coalesce(length(COLUMNS(*)::VARCHAR), -1) AS '\0' FROM cleaned_geolocation) ON *)
),
rules AS (
    SELECT *,
           table_name IN ('customers', 'geolocation', 'order_items', 'order_payments')
               OR regexp_full_match(column_name, '.*_id') OR column_name IN ('order_status', 'review_score')
               AS is_required,
           CASE WHEN regexp_full_match(column_name, '.*zip_code_prefix') THEN 10
                WHEN column_name IN ('customer_state', 'geolocation_city', 'geolocation_state') THEN 20
                WHEN regexp_full_match(column_name, '.*_id') AND table_name = 'customers' THEN 50
                WHEN regexp_full_match(column_name, '.*_(city|state|segment|status|type|title)') THEN 50
                WHEN regexp_full_match(column_name, '.*_(id|name|brand)') THEN 100
                WHEN column_name = 'review_comment_message' THEN 200 END AS allowed
    FROM lengths
)
SELECT table_name, column_name, if(size < 0, 'required', 'length') AS rule, count(*) AS violating_rows,
       nullif(max(size), -1)::INT AS longest
FROM rules WHERE size < 0 AND is_required OR size > allowed GROUP BY 1, 2, 3
