WITH {{silver_layer}}, {{gold_layer}}
SELECT g.table_name, s.row_count AS silver_rows, g.row_count AS gold_rows, silver_rows - gold_rows AS lost_rows
FROM gold_sizes g LEFT JOIN silver_sizes s ON s.table_name = g.source
