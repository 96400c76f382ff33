WITH lines AS (
    SELECT 'order_items' AS t, count(*) AS n, count(*) FILTER (price <= 0) AS ck_items_price,
           count(*) FILTER (freight_value < 0) AS ck_items_freight,
           count(*) FILTER (discount_rate < 0 OR discount_rate > 1) AS ck_items_discount
    FROM raw_order_items
),
times AS (
    SELECT 'orders' AS t, count(*) AS n, count(*) FILTER (purchase > approval) AS ck_ord_sequence_1,
           count(*) FILTER (approval > carrier) AS ck_ord_sequence_2,
           count(*) FILTER (carrier > delivery) AS ck_ord_sequence_3,
           count(*) FILTER (purchase > delivery) AS ck_ord_sequence_4
    FROM raw_orders AS o(id, customer, status, purchase, approval, carrier, delivery, estimate)
),
products AS (
    SELECT 'products' AS t, count(*) AS n, count(if(COLUMNS('.*_g$|.*_cm$|cost|price') <= 0, 1, NULL)) AS 'ck_\0'
    FROM raw_products
),
sellers AS (
    SELECT 'sellers' AS t, count(*) AS n,
           count(*) FILTER (seller_contact_age < 18 OR seller_contact_age > 100) AS ck_seller_age
    FROM raw_sellers
)
SELECT name AS constraint_name, t AS table_name, n AS checked_rows, value AS violating_rows
FROM (
    UNPIVOT (FROM lines UNION ALL BY NAME FROM times UNION ALL BY NAME FROM products UNION ALL BY NAME FROM sellers)
    ON * EXCLUDE (t, n)
)
