WITH {{parsed_records}}
SELECT record_id, is_malformed, f[1] AS review_id, f[2] AS order_id, f[3]::INT AS review_score,
       f[4] AS review_comment_title, f[5] AS review_comment_message, f[6]::TIMESTAMP AS review_creation_date,
       f[7]::TIMESTAMP AS review_answer_timestamp
FROM (SELECT * REPLACE (if(is_malformed, NULL, f) AS f) FROM parsed_records WHERE extract_name = 'order_reviews')
