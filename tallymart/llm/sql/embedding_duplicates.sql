WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
),
usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE vec_id IS NOT NULL AND label IS NOT NULL
      AND len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.place, b.place AS other, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND a.place <> b.place
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),
reached AS (
    SELECT place, place AS other, vec_id AS other_id FROM numbered
    UNION
    SELECT reached.place, links.other, links.other_id FROM reached JOIN links ON links.place = reached.other
),
components AS (SELECT place, min(other_id) AS component_id FROM reached GROUP BY place),
degrees AS (SELECT place, count(*) AS n_links FROM links GROUP BY place)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN components USING (place) LEFT JOIN degrees USING (place)
