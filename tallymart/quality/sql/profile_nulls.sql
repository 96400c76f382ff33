WITH counts AS (
    UNPIVOT (SELECT 'customers' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_customers) ON * EXCLUDE (t, n)
    UNION ALL
    UNPIVOT (SELECT 'orders' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_orders) ON * EXCLUDE (t, n)
    UNION ALL
    UNPIVOT (SELECT 'order_items' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_order_items) ON * EXCLUDE (t, n)
    UNION ALL
    UNPIVOT (SELECT 'order_payments' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_order_payments) ON * EXCLUDE (t, n)
    UNION ALL
    UNPIVOT (SELECT 'order_reviews' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_order_reviews) ON * EXCLUDE (t, n)
    UNION ALL
    UNPIVOT (SELECT 'products' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_products) ON * EXCLUDE (t, n)
    UNION ALL
    UNPIVOT (SELECT 'sellers' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_sellers) ON * EXCLUDE (t, n)
    UNION ALL
    UNPIVOT (SELECT 'geolocation' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_geolocation) ON * EXCLUDE (t, n)
)
SELECT t AS table_name, name AS column_name, n AS row_count, n - value AS null_count,
       ((20000 * null_count + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS null_percentage
FROM counts
