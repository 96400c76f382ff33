WITH {{silver_layer}}, {{latest_changes}}
SELECT * EXCLUDE (update_id, changed_at, received_at), update_id AS last_update_id FROM latest_order_changes
UNION ALL
SELECT *, NULL FROM valid_orders ANTI JOIN latest_order_changes USING (order_id)
