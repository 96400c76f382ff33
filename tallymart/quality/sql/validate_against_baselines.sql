WITH {{silver_layer}}, {{latest_changes}},
changed_orders AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at) FROM latest_order_changes
    UNION ALL
    SELECT * FROM valid_orders ANTI JOIN latest_order_changes USING (order_id)
),
approved AS (WITH {{gold_layer}}, {{approved_figures}} FROM figures),
changed AS (WITH valid_orders AS (FROM changed_orders), {{gold_layer}}, {{approved_figures}} FROM figures)
SELECT state, now.check_name, approved.figure AS baseline_value, now.figure AS actual_value,
       (actual_value - baseline_value)::DECIMAL(20, 2) AS difference,
       if(abs(difference) <= 0.01, 'PASS', 'FAIL') AS status,
       if(bool_and(status = 'PASS') OVER (PARTITION BY state), 'open', 'closed') AS gate
FROM (SELECT 'approved' AS state, * FROM approved UNION ALL SELECT 'changed', * FROM changed) now
JOIN approved ON approved.check_name = replace(now.check_name, 'unknown_band', 'canceled')
