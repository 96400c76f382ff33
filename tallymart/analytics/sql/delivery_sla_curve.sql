WITH {{silver_layer}}, {{gold_layer}},
curve AS (
    SELECT d AS delivery_days, count(*) FILTER (took = d) AS review_count,
           avg(review_score) FILTER (took = d) AS average_score,
           avg(review_score) FILTER (took <= d) AS average_within,
           avg(review_score) FILTER (took > d) AS average_beyond,
           count(*) FILTER (took <= d) * count(*) FILTER (took > d) * (average_within - average_beyond) ^ 2
               AS separation
    FROM (SELECT DISTINCT took AS d FROM loaded_reviews) JOIN loaded_reviews ON d IS NOT NULL AND took IS NOT NULL
    GROUP BY d
)
SELECT * EXCLUDE (separation),
       separation IS NOT NULL AND row_number() OVER (ORDER BY round(separation, 9) DESC NULLS LAST, delivery_days) = 1
           AS is_threshold
FROM curve
