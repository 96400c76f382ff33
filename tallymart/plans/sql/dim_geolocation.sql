-- Without the surrogate keys, whose values are open.
WITH {{silver_layer}}
SELECT * FROM valid_geolocation
