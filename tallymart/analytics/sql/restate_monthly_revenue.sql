WITH {{silver_layer}}, {{latest_changes}},
changed_orders AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at) FROM latest_order_changes
    UNION ALL
    SELECT * FROM valid_orders ANTI JOIN latest_order_changes USING (order_id)
),
earlier AS (
    WITH {{gold_layer}}
    SELECT strftime(bought, '%Y-%m') AS year_month, sum(amount) AS revenue FROM sold GROUP BY 1
),
later AS (
    WITH valid_orders AS (FROM changed_orders), {{gold_layer}}
    SELECT strftime(bought, '%Y-%m') AS year_month, sum(amount) AS revenue FROM sold GROUP BY 1
)
SELECT year_month, coalesce(earlier.revenue, 0)::DECIMAL(20, 2) AS revenue_before,
       coalesce(later.revenue, 0)::DECIMAL(20, 2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(20, 2) AS difference, difference <> 0 AS restated
FROM earlier FULL JOIN later USING (year_month)
