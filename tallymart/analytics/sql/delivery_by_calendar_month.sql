WITH {{silver_layer}}, {{gold_layer}}
SELECT month(bought)::INT AS month, count(*) AS orders, avg(took) AS average_delivery_days,
       avg(shipped - bought) AS average_days_to_carrier,
       avg(date_diff('hour', date_trunc('hour', order_purchase_timestamp), date_trunc('hour', order_approved_at)))
           AS average_hours_to_approve,
       avg(1 - late) AS on_time_rate
FROM loaded_orders WHERE arrived IS NOT NULL GROUP BY 1
