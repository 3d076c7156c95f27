WITH RECURSIVE names AS (
    SELECT DISTINCT id, uniquename FROM @products WHERE id IS NOT NULL
), reachable AS (
    SELECT id, id AS other FROM names
    UNION
    SELECT r.id, b.id
    FROM reachable r JOIN names a ON a.id = r.other JOIN names b USING (uniquename)
)
SELECT r.id, min(other) AS lineage_id, count(DISTINCT other) AS lineage_ids,
       count(DISTINCT uniquename) AS lineage_names
FROM reachable r JOIN names ON names.id = other
GROUP BY ALL
