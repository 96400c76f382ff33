WITH {{silver_layer}}, {{gold_layer}}
SELECT band AS delivery_days_band, count(*) AS review_count,
       sign(sum(review_score)) * ((200 * abs(sum(review_score)) // count(*) + 1) // 2) / 100 AS average_review_score
FROM loaded_reviews GROUP BY 1
