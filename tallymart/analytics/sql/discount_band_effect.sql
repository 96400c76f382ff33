WITH {{silver_layer}}, {{gold_layer}}
SELECT CASE WHEN discount_rate = 0 THEN 'none' WHEN discount_rate <= 0.1 THEN '1-10'
            WHEN discount_rate <= 0.2 THEN '11-20' WHEN discount_rate <= 0.3 THEN '21-30' ELSE 'over 30' END
           AS discount_band,
       count(*) AS units, sum(price)::DECIMAL(20, 2) AS net_revenue,
       sum(profit)::DOUBLE / sum(price)::DOUBLE AS gross_margin, count(*) / (SELECT count(*) FROM sold) AS unit_share,
       sum(price)::DOUBLE / (SELECT sum(price) FROM sold)::DOUBLE AS revenue_share
FROM sold GROUP BY 1
