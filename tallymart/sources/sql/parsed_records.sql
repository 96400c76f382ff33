-- Each data record with its unquoted fields f and whether it is malformed.
-- A layout has one letter per field: text, integer, amount, double or moment.
layouts(extract_name, layout) AS (
    VALUES ('customers', 'ttttitttt'), ('geolocation', 'tddtt'), ('orders', 'tttmmmmm'), ('order_items', 'tittmaaa'),
           ('order_payments', 'titia'), ('order_reviews', 'ttittmm'), ('products', 'ttttiiiiaa'),
           ('sellers', 'ttttittt')
),
split_records AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS written,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN written] AS f
    FROM csv_records JOIN layouts USING (extract_name)
    WHERE record_no <> 1
),
parsed_records AS (
    SELECT record_id, extract_name, file_name, f,
           len(f) <> length(layout) OR array_to_string(written, ',') <> record_text OR list_bool_or([
               x IS NOT NULL AND NOT CASE layout[i]
                   WHEN 'i' THEN regexp_full_match(x, '[+-]?\d+') AND TRY_CAST(x AS INT) IS NOT NULL
                   WHEN 'a' THEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)')
                                 AND TRY_CAST(x AS DECIMAL(10, 2)) IS NOT NULL
                   WHEN 'd' THEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Inf(inity)?')
                   WHEN 'm' THEN x IS NOT DISTINCT FROM
                                 strftime(try_strptime(x, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                   ELSE true END
               FOR x, i IN f]) AS is_malformed
    FROM split_records
),
well_formed AS MATERIALIZED (SELECT * FROM parsed_records WHERE NOT is_malformed)
