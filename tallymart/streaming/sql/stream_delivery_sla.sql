WITH {{latest_changes}},
ages AS (
    SELECT order_id, customer_id, order_purchase_timestamp::DATE AS purchase_date,
           (coalesce(order_delivered_customer_date, (SELECT max(changed_at) FROM latest_order_changes))::DATE
            - purchase_date)::INT AS days,
           if(order_delivered_customer_date IS NULL, 'still_open', 'delivered_late') AS breach
    FROM latest_order_changes WHERE lower(order_status) <> 'canceled'
)
SELECT * FROM ages WHERE days > 14
