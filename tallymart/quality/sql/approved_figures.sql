-- The figures of one state of the warehouse that baselines are kept for.
figures AS (
    SELECT check_name, coalesce(figure, 0)::DECIMAL(20, 2) AS figure
    FROM (SELECT 'bronze.' || table_name AS check_name, row_count AS figure FROM bronze_sizes
          UNION ALL SELECT 'silver.' || table_name, row_count FROM silver_sizes
          UNION ALL SELECT 'gold.' || table_name, row_count FROM gold_sizes
          UNION ALL SELECT 'price', sum(price) FROM loaded_lines
          UNION ALL SELECT 'freight_value', sum(freight_value) FROM loaded_lines
          UNION ALL SELECT 'payment_value', sum(payment_value) FROM loaded_payments
          UNION ALL SELECT 'canceled_orders', count(*) FROM hub WHERE status = 'canceled'
          UNION ALL SELECT 'unknown_band_orders', count(*) FROM hub WHERE arrived IS NULL)
)
