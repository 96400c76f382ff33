WITH closings AS (
    SELECT order_id, changed_at, lower(trim(order_status, ' ')) AS status, min(received_at) AS first_received
    FROM order_updates WHERE order_id IS NOT NULL AND status IN ('delivered', 'canceled') GROUP BY 1, 2, 3
)
SELECT changed_at::DATE AS day, count(*) FILTER (status = 'delivered') AS delivered_events,
       count(*) FILTER (status = 'canceled') AS canceled_events,
       count(*) FILTER (first_received > changed_at + INTERVAL 24 HOURS) AS late_events,
       canceled_events / count(*) AS canceled_share, 4 * canceled_events > count(*) AS alert
FROM closings GROUP BY 1
