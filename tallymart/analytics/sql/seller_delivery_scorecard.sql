WITH {{silver_layer}}, {{gold_layer}},
seller_orders AS (
    SELECT seller_id, order_id, late, took,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed
    FROM loaded_lines WHERE arrived IS NOT NULL GROUP BY ALL
),
scores AS (
    SELECT seller_id, avg(review_score) AS score FROM seller_orders JOIN loaded_reviews USING (order_id) GROUP BY 1
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (late = 1) AS late_orders,
       count(*) FILTER (took > 14) AS very_slow_orders, avg(took) AS average_delivery_days,
       sum(missed)::BIGINT AS missed_limit_lines, score AS average_review_score
FROM seller_orders LEFT JOIN scores USING (seller_id) GROUP BY seller_id, score
