-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}, {{gold_layer}}
SELECT * FROM loaded_products
