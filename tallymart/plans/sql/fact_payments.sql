-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}, {{gold_layer}}
SELECT order_id, payment_sequential, customer_id, payment_type, payment_installments, payment_value,
       strftime(bought, '%Y%m%d')::INT AS order_purchase_date_key
FROM loaded_payments
