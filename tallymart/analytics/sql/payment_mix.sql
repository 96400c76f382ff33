WITH {{silver_layer}}, {{gold_layer}}
SELECT lower(payment_type) AS payment_type, count(*) AS payments, sum(payment_value)::DECIMAL(20, 2) AS payment_value,
       sum(payment_value)::DOUBLE / (SELECT nullif(sum(payment_value), 0) FROM loaded_payments)::DOUBLE AS value_share,
       avg(payment_installments) AS average_installments, avg((payment_installments > 1)::INT) AS financed_share
FROM loaded_payments GROUP BY 1
