-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}, {{latest_changes}},
earlier AS (SELECT * EXCLUDE (customer_city, customer_state) FROM valid_customers),
later AS (
    SELECT * EXCLUDE (customer_city, customer_state, update_id, changed_at, received_at) FROM latest_customer_changes
)
SELECT later.*,
       CASE WHEN earlier.customer_id IS NULL THEN 'inserted' WHEN earlier = later THEN 'unchanged' ELSE 'updated' END
           AS change
FROM later LEFT JOIN earlier ON earlier.customer_id = later.customer_id
UNION ALL
SELECT *, 'unchanged' FROM earlier ANTI JOIN later USING (customer_id)
