-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}, {{gold_layer}}
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
       strftime(shipping_limit_date, '%Y%m%d')::INT AS shipping_limit_date_key,
       strftime(bought, '%Y%m%d')::INT AS order_purchase_date_key, price, freight_value, discount_rate
FROM loaded_lines
