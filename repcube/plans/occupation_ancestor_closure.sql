-- Every (fill, occupation, ancestor) reachable by one or more distinct edges, with the
-- shortest depth: a breadth-first recursion keyed by the pair that only adds unseen pairs.
WITH RECURSIVE edges AS (
    SELECT DISTINCT fill_id, occupation, parent FROM occupation_parent
),
closure(fill_id, occupation, ancestor, depth) USING KEY (fill_id, occupation, ancestor) AS (
    SELECT fill_id, occupation, parent, 1 FROM edges
    UNION
    SELECT c.fill_id, c.occupation, e.parent, c.depth + 1
    FROM closure c JOIN edges e ON e.fill_id = c.fill_id AND e.occupation = c.ancestor
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.closure r
        WHERE r.fill_id = c.fill_id AND r.occupation = c.occupation AND r.ancestor = e.parent
    )
)
SELECT CAST(fill_id AS INTEGER) AS fill_id, CAST(occupation AS BIGINT) AS occupation,
       CAST(ancestor AS BIGINT) AS ancestor, CAST(depth AS INTEGER) AS depth
FROM closure
