WITH {{silver_layer}}, {{gold_layer}}
SELECT * FROM (VALUES
    ('revenue_by_month', (SELECT count(DISTINCT date_trunc('month', bought)) FROM sold)),
    ('order_value_by_month', (SELECT count(DISTINCT date_trunc('month', bought)) FROM sold)),
    ('category_profit', (SELECT count(DISTINCT lower(product_category_name)) FROM sold)),
    ('top_products', (SELECT least(count(DISTINCT product_id), 10) FROM sold)),
    ('discount_units_revenue', (SELECT count(DISTINCT discount_rate) FROM sold)),
    ('segment_sales', (SELECT count(DISTINCT lower(customer_segment)) FROM sold)),
    ('seller_profit', (SELECT count(DISTINCT seller_id) FROM sold)),
    ('repeat_customer_share', (
        SELECT count(DISTINCT n > 1)
        FROM (SELECT count(*) AS n FROM loaded_orders WHERE status = 'delivered' GROUP BY customer_unique_id))),
    ('review_score_by_delivery_band', (SELECT count(DISTINCT band) FROM loaded_reviews)),
    ('review_score_by_month', (SELECT count(DISTINCT date_trunc('month', review_creation_date)) FROM loaded_reviews)),
    ('delivered_customer_count', 1)
) AS reports(report_name, row_count)
