-- The valid rows that gold takes, by natural ids. hub is dim_order; sold holds the lines of delivered orders.
span AS (
    SELECT (SELECT min(order_purchase_timestamp) FROM valid_orders)::DATE AS first_day,
           (max(moment)::DATE + INTERVAL 1 YEAR)::DATE AS last_day
    FROM (SELECT unnest([*COLUMNS('_timestamp$|_at$|_date$')]) AS moment FROM valid_orders
          UNION ALL SELECT shipping_limit_date FROM valid_order_items
          UNION ALL SELECT review_answer_timestamp FROM valid_order_reviews)
),
calendar AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM span),
loaded_products AS (SELECT * FROM valid_products WHERE COLUMNS(*) IS NOT NULL),
loaded_sellers AS (
    SELECT * FROM (SELECT * EXCLUDE (seller_city, seller_state) FROM valid_sellers) WHERE COLUMNS(*) IS NOT NULL
),
hub AS (
    SELECT *, lower(order_status) AS status, order_purchase_timestamp::DATE AS bought,
           order_approved_at::DATE AS approved, order_delivered_carrier_date::DATE AS shipped,
           order_delivered_customer_date::DATE AS arrived, order_estimated_delivery_date::DATE AS promised,
           (arrived - bought)::INT AS took, (arrived > promised)::INT AS late,
           CASE WHEN took > 14 THEN 'Very Slow' WHEN took > 7 THEN 'Slow' WHEN took > 3 THEN 'Normal'
                WHEN took IS NOT NULL THEN 'Fast' ELSE 'Unknown' END AS band
    FROM valid_orders
    WHERE order_purchase_timestamp::DATE IN (FROM calendar) AND order_approved_at::DATE IN (FROM calendar)
      AND order_estimated_delivery_date::DATE IN (FROM calendar)
),
loaded_orders AS (SELECT * FROM hub JOIN valid_customers USING (customer_id)),
loaded_lines AS (
    SELECT *, price + freight_value AS amount, price - cost AS profit
    FROM valid_order_items
    JOIN loaded_orders USING (order_id)
    JOIN (SELECT * EXCLUDE (price) FROM loaded_products) USING (product_id)
    JOIN loaded_sellers USING (seller_id)
    WHERE shipping_limit_date::DATE IN (FROM calendar)
),
loaded_payments AS (SELECT * FROM valid_order_payments JOIN loaded_orders USING (order_id)),
loaded_reviews AS (
    SELECT * FROM valid_order_reviews JOIN loaded_orders USING (order_id)
    WHERE review_creation_date::DATE IN (FROM calendar)
),
sold AS (SELECT * FROM loaded_lines WHERE status = 'delivered'),
silver_sizes(table_name, row_count) AS (
    VALUES ('customers', (SELECT count(*) FROM valid_customers)),
           ('orders', (SELECT count(*) FROM valid_orders)),
           ('order_items', (SELECT count(*) FROM valid_order_items)),
           ('order_payments', (SELECT count(*) FROM valid_order_payments)),
           ('order_reviews', (SELECT count(*) FROM valid_order_reviews)),
           ('products', (SELECT count(*) FROM valid_products)),
           ('sellers', (SELECT count(*) FROM valid_sellers)),
           ('geolocation', (SELECT count(*) FROM valid_geolocation))
),
bronze_sizes(table_name, row_count) AS (
    VALUES ('customers', (SELECT count(*) FROM raw_customers)),
           ('orders', (SELECT count(*) FROM raw_orders)),
           ('order_items', (SELECT count(*) FROM raw_order_items)),
           ('order_payments', (SELECT count(*) FROM raw_order_payments)),
           ('order_reviews', (SELECT count(*) FROM raw_order_reviews)),
           ('products', (SELECT count(*) FROM raw_products)),
           ('sellers', (SELECT count(*) FROM raw_sellers)),
           ('geolocation', (SELECT count(*) FROM raw_geolocation))
),
gold_sizes(table_name, source, row_count) AS (
    VALUES ('dim_customer', 'customers', (SELECT count(*) FROM valid_customers)),
           ('dim_geolocation', 'geolocation', (SELECT count(*) FROM valid_geolocation)),
           ('dim_product', 'products', (SELECT count(*) FROM loaded_products)),
           ('dim_seller', 'sellers', (SELECT count(*) FROM loaded_sellers)),
           ('dim_date', NULL, (SELECT count(*) FROM calendar)),
           ('dim_order', 'orders', (SELECT count(*) FROM hub)),
           ('fact_orders', 'orders', (SELECT count(*) FROM loaded_orders)),
           ('fact_sales', 'order_items', (SELECT count(*) FROM loaded_lines)),
           ('fact_payments', 'order_payments', (SELECT count(*) FROM loaded_payments)),
           ('fact_reviews', 'order_reviews', (SELECT count(*) FROM loaded_reviews))
)
