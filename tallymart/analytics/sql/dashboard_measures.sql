WITH {{silver_layer}}, {{gold_layer}},
facts AS (
    SELECT 'order' AS fact, * FROM loaded_orders
    UNION ALL BY NAME SELECT 'line' AS fact, * FROM loaded_lines
    UNION ALL BY NAME SELECT 'payment' AS fact, * FROM loaded_payments
    UNION ALL BY NAME SELECT 'review' AS fact, * FROM loaded_reviews
),
described AS (
    SELECT *,
           CASE date_role WHEN 'purchase' THEN bought WHEN 'approval' THEN approved WHEN 'carrier' THEN shipped
                WHEN 'delivery' THEN arrived WHEN 'estimate' THEN promised
                ELSE coalesce(if(date_role = 'shipping_limit', shipping_limit_date, NULL), review_creation_date, bought)
           END AS dated,
           MAP {'year': coalesce(strftime(dated, '%Y'), 'unknown'),
                'year_month': coalesce(strftime(dated, '%Y-%m'), 'unknown'), 'segment': lower(customer_segment),
                'state': coalesce(lower(geolocation_state), 'unknown'), 'delivery_band': lower(band),
                'category': lower(product_category_name), 'discount_rate': discount_rate::TEXT,
                'payment_type': lower(payment_type)} AS own
    FROM report_views, facts LEFT JOIN valid_geolocation ON zip_code_prefix = customer_zip_code_prefix
),
passing AS (
    SELECT *, own[sliced_by] AS slice FROM described
    WHERE coalesce(list_has_all([f.attribute FOR f IN filters IF own[f.attribute] = lower(f.value)],
                                [f.attribute FOR f IN filters IF own[f.attribute] <> lower(f.value)]), true)
),
members AS (
    SELECT view_id, 'ALL' AS member FROM report_views UNION SELECT view_id, slice FROM passing WHERE slice IS NOT NULL
),
narrowed AS (
    SELECT m.*, p.* EXCLUDE (view_id), fact = 'line' AND status = 'delivered' AS is_sold,
           fact = 'order' AND status = 'delivered' AS is_received,
           count_if(is_received) OVER (PARTITION BY m.view_id, member, customer_unique_id) AS received_by_person
    FROM members m LEFT JOIN passing p ON p.view_id = m.view_id AND (member IN ('ALL', slice) OR slice IS NULL)
),
figures AS (
    SELECT view_id, member,
           sum(amount) FILTER (is_sold) AS a_total_revenue, sum(price) FILTER (is_sold) AS a_net_revenue,
           sum(profit) FILTER (is_sold) AS a_gross_profit, count(*) FILTER (is_sold) AS a_units_sold,
           sum(freight_value) FILTER (is_sold) AS a_freight_revenue,
           sum(amount) FILTER (status = 'canceled') AS a_canceled_value, sum(payment_value) AS a_payment_value,
           count(*) FILTER (is_received) AS a_delivered_orders, count(*) FILTER (fact = 'order') AS a_orders,
           count(DISTINCT customer_unique_id) FILTER (is_received) AS a_customers, count(review_id) AS a_review_count,
           count(DISTINCT customer_unique_id) FILTER (received_by_person > 1) AS a_repeat_customers,
           a_gross_profit / a_net_revenue AS r_gross_margin,
           a_total_revenue / count(DISTINCT order_id) FILTER (is_sold) AS r_aov,
           avg((discount_rate > 0)::INT) FILTER (is_sold) AS r_discounted_unit_share,
           coalesce(a_canceled_value, 0) / sum(amount) AS r_canceled_value_share,
           a_repeat_customers / nullif(a_customers, 0) AS r_repeat_rate,
           a_delivered_orders / nullif(a_customers, 0) AS r_orders_per_customer,
           avg((status = 'canceled')::INT) FILTER (fact = 'order') AS r_cancel_rate,
           avg(1 - late) FILTER (fact = 'order') AS r_on_time_rate,
           avg(took) FILTER (fact = 'order') AS r_average_delivery_days,
           avg(date_diff('hour', order_purchase_timestamp, order_approved_at)) FILTER (fact = 'order')
               AS r_average_hours_to_approve,
           avg(payment_installments) AS r_average_installments, avg(review_score) AS r_average_review_score
    FROM narrowed GROUP BY view_id, member
)
SELECT view_id, member, name[3:] AS measure, figure AS amount, NULL::DOUBLE AS ratio
FROM (SELECT view_id, member, coalesce(COLUMNS('^a_.*'), 0)::DECIMAL(20, 2) FROM figures)
     UNPIVOT (figure FOR name IN (COLUMNS('^a_.*')))
UNION ALL
SELECT view_id, member, name[3:], NULL, figure
FROM (SELECT view_id, member, COLUMNS('^r_.*')::DOUBLE FROM figures)
     UNPIVOT INCLUDE NULLS (figure FOR name IN (COLUMNS('^r_.*')))
