WITH {{silver_layer}}, {{gold_layer}}
SELECT strftime(bought, '%Y-%m') AS year_month, sum(amount)::DECIMAL(20, 2) AS total_revenue FROM sold GROUP BY 1
