WITH {{silver_layer}}
SELECT * FROM valid_products
