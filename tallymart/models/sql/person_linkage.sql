WITH RECURSIVE {{silver_layer}},
bearers AS (
    SELECT DISTINCT customer_unique_id AS person, customer_zip_code_prefix AS zip,
           translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM valid_customers
),
links AS (
    SELECT a.person AS one, b.person AS other FROM bearers a JOIN bearers b USING (zip, name)
    WHERE zip <> '' AND name <> ''
),
reached(person, other) AS (
    SELECT person, person FROM bearers
    UNION
    SELECT person, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT person AS customer_unique_id, min(other) AS linked_id, count(DISTINCT other) AS group_size
FROM reached GROUP BY 1
