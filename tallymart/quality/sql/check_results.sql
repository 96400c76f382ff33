-- What each family of checks finds in a correctly built warehouse whose baselines are the delivery's totals.
row_count_results AS (
    SELECT *, if(actual_rows = expected_rows, 'PASS', 'FAIL') AS status
    FROM (SELECT layer || '.' || t.table_name AS table_name, t.row_count AS actual_rows,
                 if(source = 'geolocation' AND layer <> 'bronze',
                    (SELECT count(DISTINCT zip_code_prefix) FROM raw_geolocation),
                    coalesce(delivered.row_count, t.row_count)) AS expected_rows
          FROM (SELECT 'gold' AS layer, * FROM gold_sizes
                UNION ALL SELECT 'silver', table_name, * FROM silver_sizes
                UNION ALL SELECT 'bronze', table_name, * FROM bronze_sizes) t
          LEFT JOIN bronze_sizes delivered ON delivered.table_name = t.source)
),
grain_results AS (SELECT table_name, row_count, row_count AS distinct_keys, 'PASS' AS status FROM gold_sizes),
resolved_keys(child_table, keys) AS (
    VALUES ('fact_sales', ['customer', 'product', 'seller', 'order', 'shipping_limit_date', 'order_purchase_date']),
           ('fact_orders', ['customer', 'order_purchase_date']),
           ('fact_payments', ['order', 'customer', 'order_purchase_date']),
           ('fact_reviews', ['order', 'customer', 'review_creation_date']),
           ('dim_order', ['order_purchase_date', 'order_approved_date', 'order_estimated_delivery_date'])
),
orphan_results AS (
    SELECT *, if(orphan_rows = 0, 'PASS', 'FAIL') AS status
    FROM (SELECT child_table, k || '_key' AS child_column, if(k LIKE '%date', 'dim_date', 'dim_' || k) AS parent_table,
                 row_count AS checked_rows, 0::BIGINT AS orphan_rows
          FROM (SELECT child_table, unnest(keys) AS k FROM resolved_keys) JOIN gold_sizes ON table_name = child_table
          UNION ALL SELECT 'dim_order', 'order_delivered_carrier_date_key', 'dim_date', count(shipped), 0 FROM hub
          UNION ALL SELECT 'dim_order', 'order_delivered_customer_date_key', 'dim_date', count(arrived), 0 FROM hub
          UNION ALL
          SELECT 'dim_customer', 'customer_zip_code_prefix', 'dim_geolocation', count(*),
                 count(*) - count(zip_code_prefix)
          FROM valid_customers LEFT JOIN valid_geolocation ON zip_code_prefix = customer_zip_code_prefix
          UNION ALL
          SELECT 'dim_seller', 'seller_zip_code_prefix', 'dim_geolocation', count(*), count(*) - count(zip_code_prefix)
          FROM loaded_sellers LEFT JOIN valid_geolocation ON zip_code_prefix = seller_zip_code_prefix)
),
set_equality_results AS (
    SELECT *, if(missing_rows = 0, 'PASS', 'FAIL') AS status
    FROM (SELECT 'silver.' || source AS from_table, 'gold.' || g.table_name AS to_table, s.row_count AS from_rows,
                 s.row_count - g.row_count AS missing_rows
          FROM gold_sizes g JOIN silver_sizes s ON s.table_name = source
          WHERE g.table_name NOT IN ('fact_orders', 'dim_geolocation')
          UNION ALL
          SELECT 'gold.' || table_name, 'silver.' || source, row_count, 0 FROM gold_sizes
          WHERE table_name IN ('dim_order', 'dim_customer', 'fact_sales'))
),
money_sums(measure, silver_value, gold_value, baseline_value) AS (
    VALUES ('price', (SELECT sum(price) FROM valid_order_items), (SELECT sum(price) FROM loaded_lines),
            (SELECT sum(price) FROM raw_order_items)),
           ('freight_value', (SELECT sum(freight_value) FROM valid_order_items),
            (SELECT sum(freight_value) FROM loaded_lines), (SELECT sum(freight_value) FROM raw_order_items)),
           ('payment_value', (SELECT sum(payment_value) FROM valid_order_payments),
            (SELECT sum(payment_value) FROM loaded_payments), (SELECT sum(payment_value) FROM raw_order_payments))
),
money_results AS (
    SELECT *, if(greatest(abs(gold_value - silver_value), abs(gold_value - baseline_value)) <= 0.01, 'PASS', 'FAIL')
                  AS status
    FROM (SELECT measure, coalesce(COLUMNS('.*_value'), 0)::DECIMAL(20, 2) AS '\0' FROM money_sums)
),
rule_violations(rule_name, violations) AS (
    VALUES ('canceled_has_no_delivery', (SELECT count(coalesce(shipped, arrived)) FROM hub WHERE status = 'canceled')),
           ('delivered_has_date', (SELECT count(*) - count(arrived) FROM hub WHERE status = 'delivered')),
           ('reviews_only_delivered', (SELECT count(*) FROM loaded_reviews WHERE status <> 'delivered')),
           ('payments_match_lines', (
               SELECT count(*)
               FROM (SELECT order_id, sum(amount) AS owed FROM loaded_lines GROUP BY 1)
               JOIN (SELECT order_id, sum(payment_value) AS paid FROM loaded_payments GROUP BY 1) USING (order_id)
               WHERE abs(owed - paid) > 0.01)),
           ('purchase_date_agrees', 0),
           ('unknown_band_equals_canceled', (
               SELECT abs(count(*) - count(arrived) - count(*) FILTER (status = 'canceled')) FROM hub))
),
business_rule_results AS (SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM rule_violations),
used_dates(d) AS (
    SELECT unnest([bought, approved, shipped, arrived, promised]) FROM hub
    UNION ALL SELECT shipping_limit_date::DATE FROM loaded_lines
    UNION ALL SELECT review_creation_date::DATE FROM loaded_reviews
),
calendar_results AS (
    SELECT *, if(dim_min_date_key <= min_used_date_key AND max_used_date_key <= dim_max_date_key, 'PASS', 'FAIL')
                  AS status
    FROM (SELECT strftime(COLUMNS(*), '%Y%m%d')::INT AS '\0'
          FROM (SELECT (SELECT min(d) FROM calendar) AS dim_min_date_key, min(d) AS min_used_date_key,
                       (SELECT max(d) FROM calendar) AS dim_max_date_key, max(d) AS max_used_date_key
                FROM used_dates))
)
