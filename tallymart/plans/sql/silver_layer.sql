-- Per extract: cleaned_*, each row with whether it breaks a rule, and valid_*, which silver takes.
cleaned_customers AS (
    SELECT *, (customer_age IS NOT NULL AND length(customer_id) <= 50 AND length(customer_unique_id) <= 50
               AND length(customer_name) <= 100 AND length(customer_zip_code_prefix) <= 10
               AND length(customer_city) <= 50 AND length(customer_state) <= 20
               AND length(customer_segment) <= 50) IS NOT TRUE AS breaks
    FROM (SELECT * REPLACE (
              trim(customer_name, ' ') AS customer_name,
              CASE upper(trim(customer_gender, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END
                  AS customer_gender,
              trim(customer_zip_code_prefix, ' ') AS customer_zip_code_prefix,
              trim(customer_city, ' ') AS customer_city, trim(customer_state, ' ') AS customer_state,
              trim(customer_segment, ' ') AS customer_segment)
          FROM raw_customers)
),
cleaned_geolocation AS (
    SELECT *, (length(zip_code_prefix) <= 10 AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
               AND length(geolocation_city) <= 20 AND length(geolocation_state) <= 20) IS NOT TRUE AS breaks
    FROM (SELECT zip_code_prefix, avg(COLUMNS('_lat|_lng')), max(trim(COLUMNS('_city|_state'), ' '))
          FROM raw_geolocation GROUP BY zip_code_prefix)
        AS zips(zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
),
cleaned_orders AS (
    SELECT *, (length(order_id) <= 100 AND length(customer_id) <= 100 AND length(order_status) <= 50) IS NOT TRUE
              OR (order_approved_at < order_purchase_timestamp
                  OR order_delivered_carrier_date < order_approved_at
                  OR order_delivered_customer_date < order_delivered_carrier_date
                  OR order_delivered_customer_date < order_purchase_timestamp) IS TRUE AS breaks
    FROM (SELECT * REPLACE (trim(order_status, ' ') AS order_status) FROM raw_orders)
),
cleaned_order_items AS (
    SELECT *, (length(order_id) <= 100 AND length(product_id) <= 100 AND length(seller_id) <= 100
               AND order_item_id IS NOT NULL AND shipping_limit_date IS NOT NULL
               AND price > 0 AND freight_value >= 0 AND discount_rate BETWEEN 0 AND 1) IS NOT TRUE AS breaks
    FROM raw_order_items
),
cleaned_order_payments AS (
    SELECT *, (length(order_id) <= 100 AND length(payment_type) <= 50 AND payment_sequential IS NOT NULL
               AND payment_installments IS NOT NULL AND payment_value IS NOT NULL) IS NOT TRUE AS breaks
    FROM (SELECT * REPLACE (trim(payment_type, ' ') AS payment_type) FROM raw_order_payments)
),
cleaned_order_reviews AS (
    SELECT *, (length(review_id) <= 100 AND length(order_id) <= 100 AND review_score IS NOT NULL) IS NOT TRUE
              OR (length(review_comment_title) > 50 OR length(review_comment_message) > 200) IS TRUE AS breaks
    FROM (SELECT * REPLACE (trim(review_comment_title, ' ') AS review_comment_title,
                            trim(review_comment_message, ' ') AS review_comment_message)
          FROM raw_order_reviews)
),
cleaned_products AS (
    SELECT *, product_id IS NULL
              OR (greatest(length(product_id), length(product_category_name), length(product_name),
                           length(product_brand)) > 100
                  OR least(product_weight_g, product_length_cm, product_height_cm, product_width_cm) <= 0
                  OR least(cost, price) <= 0) IS TRUE AS breaks
    FROM (SELECT * REPLACE (trim(product_category_name, ' ') AS product_category_name,
                            trim(product_name, ' ') AS product_name, trim(product_brand, ' ') AS product_brand)
          FROM raw_products)
),
cleaned_sellers AS (
    SELECT *, seller_id IS NULL
              OR (greatest(length(seller_id), length(seller_company_name), length(seller_contact_name)) > 100
                  OR length(seller_zip_code_prefix) > 10 OR greatest(length(seller_city), length(seller_state)) > 50
                  OR seller_contact_age NOT BETWEEN 18 AND 100) IS TRUE AS breaks
    FROM (SELECT * REPLACE (
              trim(seller_company_name, ' ') AS seller_company_name,
              trim(seller_contact_name, ' ') AS seller_contact_name,
              CASE upper(trim(seller_contact_gender, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END
                  AS seller_contact_gender,
              trim(seller_zip_code_prefix, ' ') AS seller_zip_code_prefix,
              trim(seller_city, ' ') AS seller_city, trim(seller_state, ' ') AS seller_state)
          FROM raw_sellers)
),
valid_geolocation AS (SELECT * EXCLUDE (breaks) FROM cleaned_geolocation WHERE NOT breaks),
valid_customers AS (
    SELECT * EXCLUDE (breaks) FROM (SELECT DISTINCT * FROM cleaned_customers)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND NOT breaks
),
valid_orders AS (
    SELECT * EXCLUDE (breaks) FROM (SELECT DISTINCT * FROM cleaned_orders)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND NOT breaks
),
valid_order_items AS (
    SELECT * EXCLUDE (breaks) FROM (SELECT DISTINCT * FROM cleaned_order_items)
    QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1 AND NOT breaks
),
valid_order_payments AS (
    SELECT * EXCLUDE (breaks) FROM (SELECT DISTINCT * FROM cleaned_order_payments)
    QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1 AND NOT breaks
),
valid_order_reviews AS (
    SELECT * EXCLUDE (breaks) FROM (SELECT DISTINCT * FROM cleaned_order_reviews)
    QUALIFY count(*) OVER (PARTITION BY review_id) = 1 AND NOT breaks
),
valid_products AS (
    SELECT * EXCLUDE (breaks) FROM (SELECT DISTINCT * FROM cleaned_products)
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1 AND NOT breaks
),
valid_sellers AS (
    SELECT * EXCLUDE (breaks) FROM (SELECT DISTINCT * FROM cleaned_sellers)
    QUALIFY count(*) OVER (PARTITION BY seller_id) = 1 AND NOT breaks
)
