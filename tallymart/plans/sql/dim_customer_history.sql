WITH {{silver_layer}},
changes AS (
    WITH raw_customers AS (FROM customer_updates), {{silver_layer}}
    SELECT * EXCLUDE (breaks, received_at) FROM cleaned_customers WHERE NOT breaks
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
opening AS (
    SELECT *, [customer_unique_id, customer_name, customer_gender, customer_age::TEXT, customer_zip_code_prefix,
               customer_segment] AS tracked
    FROM (FROM valid_customers UNION ALL BY NAME FROM changes)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current, update_id, customer_unique_id,
       customer_name, customer_gender, customer_age, customer_zip_code_prefix, customer_segment
FROM opening
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
