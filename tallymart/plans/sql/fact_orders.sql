-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}, {{gold_layer}}
SELECT order_id, customer_id, strftime(bought, '%Y%m%d')::INT AS order_purchase_date_key, took AS delivery_days,
       (approved - bought)::INT AS days_to_approve,
       date_diff('hour', date_trunc('hour', order_purchase_timestamp), date_trunc('hour', order_approved_at))::INT
           AS hours_to_approve,
       (shipped - bought)::INT AS days_to_carrier
FROM loaded_orders
