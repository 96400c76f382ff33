WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0),
phrases AS (
    SELECT doc_id, item_id, is_item, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, sizes WHERE NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT d.doc_id, list_unique(flatten(list(range(d.start, d.start + d.size)))) AS words_hit,
           list_sort(list_distinct(list(b.item_id::TEXT))) AS items
    FROM phrases d JOIN phrases b USING (phrase) WHERE b.is_item AND NOT d.is_item GROUP BY d.doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0)::BIGINT AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE NOT is_item
