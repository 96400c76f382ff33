WITH {{silver_layer}}
SELECT * FROM valid_order_items
