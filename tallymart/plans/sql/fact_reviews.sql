-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}, {{gold_layer}}
SELECT review_id, order_id, customer_id, review_score,
       strftime(review_creation_date, '%Y%m%d')::INT AS review_creation_date_key
FROM loaded_reviews
