WITH {{silver_layer}}, {{gold_layer}}
SELECT year(d)::INT AS year, min(d) AS first_day, max(d) AS last_day, count(*) AS days,
       count(*) FILTER (isoyear(d) < year(d)) AS days_in_previous_iso_year,
       count(*) FILTER (isoyear(d) > year(d)) AS days_in_next_iso_year
FROM calendar GROUP BY 1
