WITH {{parsed_records}}
SELECT extract_name, count(DISTINCT file_name) AS files, count(*) FILTER (NOT is_malformed) AS appended_rows,
       count(*) FILTER (is_malformed) AS quarantined_records
FROM parsed_records GROUP BY 1
