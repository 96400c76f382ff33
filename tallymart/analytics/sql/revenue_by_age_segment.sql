WITH {{silver_layer}}, {{gold_layer}}
SELECT CASE WHEN customer_age < 25 THEN 'under 25' WHEN customer_age < 45 THEN '25-44'
            WHEN customer_age < 65 THEN '45-64' ELSE '65 and over' END AS age_group,
       lower(customer_segment) AS segment, count(DISTINCT customer_unique_id) AS customers,
       sum(price)::DECIMAL(20, 2) AS net_revenue,
       sum(price)::DOUBLE / (SELECT sum(price) FROM sold)::DOUBLE AS revenue_share
FROM sold GROUP BY 1, 2
