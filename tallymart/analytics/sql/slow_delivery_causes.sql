WITH {{silver_layer}}, {{gold_layer}},
places AS (
    SELECT zip_code_prefix AS zip, upper(geolocation_state) AS state,
           if(abs(geolocation_lat) <= 90, radians(geolocation_lat), NULL) AS lat,
           if(abs(geolocation_lng) <= 180, radians(geolocation_lng), NULL) AS lng
    FROM valid_geolocation
)
SELECT coalesce(a.state, 'unknown') AS from_state, coalesce(b.state, 'unknown') AS to_state, took > 14 AS very_slow,
       count(*) AS shipments,
       avg(epoch(order_approved_at - order_purchase_timestamp)) / 3600 AS approval_hours,
       avg(epoch(order_delivered_carrier_date - order_approved_at)) / 3600 AS handling_hours,
       avg(epoch(order_delivered_customer_date - order_delivered_carrier_date)) / 3600 AS transit_hours,
       avg(12742 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2)))
           AS distance_km
FROM (SELECT DISTINCT ON (order_id, seller_id) * FROM loaded_lines WHERE shipped IS NOT NULL AND arrived IS NOT NULL)
LEFT JOIN places a ON a.zip = seller_zip_code_prefix
LEFT JOIN places b ON b.zip = customer_zip_code_prefix
GROUP BY ALL
