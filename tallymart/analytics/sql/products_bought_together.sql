WITH {{silver_layer}}, {{gold_layer}},
held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM (SELECT DISTINCT order_id, product_id FROM sold)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.n AS orders_a, b.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM sold) / (a.n * b.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
