WITH {{silver_layer}}, {{gold_layer}}
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, day(d)::INT AS day, dayname(d) AS day_name,
       isodow(d)::INT AS day_of_week, dayofyear(d)::INT AS day_of_year, weekofyear(d)::INT AS week_of_year,
       isoyear(d)::INT AS iso_year, date_trunc('week', d)::DATE AS week_start_date,
       week_start_date + 6 AS week_end_date, month(d)::INT AS month, monthname(d) AS month_name,
       strftime(d, '%b') AS month_short_name, quarter(d)::INT AS quarter, 'Q' || quarter(d) AS quarter_name,
       year(d)::INT AS year, strftime(d, '%Y-%m') AS year_month, (isodow(d) > 5)::INT AS is_weekend,
       (day(d) = 1)::INT AS is_month_start, (day(d + 1) = 1)::INT AS is_month_end
FROM calendar
