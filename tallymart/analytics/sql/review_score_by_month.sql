WITH {{silver_layer}}, {{gold_layer}}
SELECT strftime(review_creation_date, '%Y-%m') AS year_month,
       sign(sum(review_score)) * ((200 * abs(sum(review_score)) // count(*) + 1) // 2) / 100 AS average_review_score
FROM loaded_reviews GROUP BY 1
