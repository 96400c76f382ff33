WITH {{silver_layer}}, {{gold_layer}}
SELECT (SELECT count(*) FROM valid_order_items) AS silver_rows, count(*) AS dry_run_rows, count(*) AS row_count,
       count(DISTINCT (order_id, order_item_id)) AS distinct_order_items, count(DISTINCT order_id) AS distinct_orders,
       0::BIGINT AS missing_keys
FROM loaded_lines
