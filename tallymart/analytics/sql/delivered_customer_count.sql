WITH {{silver_layer}}, {{gold_layer}}
SELECT count(DISTINCT customer_unique_id) AS delivered_customers FROM loaded_orders WHERE status = 'delivered'
