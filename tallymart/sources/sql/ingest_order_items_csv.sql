WITH {{parsed_records}}
SELECT record_id, is_malformed, f[1] AS order_id, f[2]::INT AS order_item_id, f[3] AS product_id, f[4] AS seller_id,
       f[5]::TIMESTAMP AS shipping_limit_date, f[6]::DECIMAL(10, 2) AS price, f[7]::DECIMAL(10, 2) AS freight_value,
       f[8]::DECIMAL(10, 2) AS discount_rate
FROM (SELECT * REPLACE (if(is_malformed, NULL, f) AS f) FROM parsed_records WHERE extract_name = 'order_items')
