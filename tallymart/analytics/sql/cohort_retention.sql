WITH {{silver_layer}}, {{gold_layer}},
visits AS (
    SELECT customer_unique_id, bought,
           date_trunc('month', min(bought) OVER (PARTITION BY customer_unique_id)) AS cohort
    FROM loaded_orders WHERE status = 'delivered'
),
cohorts AS (SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size FROM visits GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, bought)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort) GROUP BY 1, 2, cohort_size
