WITH {{silver_layer}}, {{gold_layer}},
facts AS (
    SELECT 'fact_orders' AS fact_table, * FROM loaded_orders
    UNION ALL BY NAME SELECT 'fact_sales' AS fact_table, * FROM loaded_lines
    UNION ALL BY NAME SELECT 'fact_payments' AS fact_table, * FROM loaded_payments
    UNION ALL BY NAME SELECT 'fact_reviews' AS fact_table, * FROM loaded_reviews
),
reached AS (
    SELECT fact_table, c.zip_code_prefix AS buyer_zip, s.zip_code_prefix AS seller_zip,
           [bought, approved, shipped, arrived, promised, shipping_limit_date::DATE, review_creation_date::DATE] AS days
    FROM facts
    LEFT JOIN valid_geolocation c ON c.zip_code_prefix = customer_zip_code_prefix
    LEFT JOIN valid_geolocation s ON s.zip_code_prefix = seller_zip_code_prefix
),
routes AS (
    SELECT *, CASE WHEN model = 'report' THEN 1
                   WHEN dimension_table = 'dim_date' THEN 6 + (fact_table = 'fact_sales')::INT
                   WHEN dimension_table = 'dim_geolocation' AND fact_table = 'fact_sales' THEN 2
                   ELSE 1 END::BIGINT AS paths
    FROM unnest(['report', 'all_links']) m(model),
         unnest(['fact_orders', 'fact_sales', 'fact_payments', 'fact_reviews']) f(fact_table),
         unnest(['dim_customer', 'dim_order', 'dim_date', 'dim_geolocation', 'dim_product', 'dim_seller'])
             d(dimension_table)
    WHERE fact_table = 'fact_sales' OR dimension_table NOT IN ('dim_product', 'dim_seller')
),
ends AS (
    SELECT routes.*, CASE WHEN days IS NULL THEN NULL
                          WHEN dimension_table = 'dim_geolocation' THEN list_unique([buyer_zip, seller_zip][:paths])
                          WHEN paths > 1 THEN list_unique(days) ELSE 1 END AS rows_reached
    FROM routes LEFT JOIN reached USING (fact_table)
)
SELECT model, fact_table, dimension_table, paths, count(*) FILTER (rows_reached = 0) AS unreached_rows,
       count(*) FILTER (rows_reached > 1) AS conflicting_rows, if(paths = 1, 'PASS', 'FAIL') AS status
FROM ends GROUP BY ALL
