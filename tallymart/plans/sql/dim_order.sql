-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}, {{gold_layer}}
SELECT order_id, order_status, strftime(bought, '%Y%m%d')::INT AS order_purchase_date_key,
       strftime(approved, '%Y%m%d')::INT AS order_approved_date_key,
       strftime(shipped, '%Y%m%d')::INT AS order_delivered_carrier_date_key,
       strftime(arrived, '%Y%m%d')::INT AS order_delivered_customer_date_key,
       strftime(promised, '%Y%m%d')::INT AS order_estimated_delivery_date_key,
       band AS delivery_days_band, late AS is_late
FROM hub
