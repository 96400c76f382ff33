-- The rule-keeping change that wins for each order and for each customer.
latest_order_changes AS (
    WITH raw_orders AS (FROM order_updates), {{silver_layer}}
    SELECT * EXCLUDE (breaks) FROM cleaned_orders WHERE NOT breaks
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
latest_customer_changes AS (
    WITH raw_customers AS (FROM customer_updates), {{silver_layer}}
    SELECT * EXCLUDE (breaks) FROM cleaned_customers WHERE NOT breaks
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
