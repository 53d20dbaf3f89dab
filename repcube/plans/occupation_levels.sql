-- Groups of occupations that reach each other, and the longest way up from each.
WITH RECURSIVE edges AS (SELECT DISTINCT fill_id, occupation AS a, parent AS b FROM occupation_parent),
nodes AS (SELECT fill_id, a AS x FROM edges UNION SELECT fill_id, b FROM edges),
reach(fill_id, a, b) AS (
    SELECT fill_id, a, b FROM edges
    UNION
    SELECT r.fill_id, r.a, e.b FROM reach r JOIN edges e ON e.fill_id = r.fill_id AND e.a = r.b
),
groups AS (
    SELECT n.fill_id, n.x, least(n.x, coalesce(min(r.b), n.x)) AS g
    FROM nodes n LEFT JOIN (
        SELECT r.fill_id, r.a, r.b FROM reach r JOIN reach back ON back.fill_id = r.fill_id AND back.a = r.b AND back.b = r.a
    ) r ON r.fill_id = n.fill_id AND r.a = n.x
    GROUP BY n.fill_id, n.x
),
up AS (
    SELECT DISTINCT e.fill_id, p.g AS a, q.g AS b FROM edges e
    JOIN groups p ON p.fill_id = e.fill_id AND p.x = e.a JOIN groups q ON q.fill_id = e.fill_id AND q.x = e.b
    WHERE p.g <> q.g
),
ways(fill_id, g, level) AS (
    SELECT DISTINCT fill_id, g, 0 FROM groups
    UNION
    SELECT u.fill_id, u.a, w.level + 1 FROM ways w JOIN up u ON u.fill_id = w.fill_id AND u.b = w.g
)
SELECT g.fill_id, g.x AS occupation, g.g AS group_id,
       CAST(count(*) OVER (PARTITION BY g.fill_id, g.g) AS INTEGER) AS group_size, l.level
FROM groups g JOIN (SELECT fill_id, g, max(level) AS level FROM ways GROUP BY ALL) l ON l.fill_id = g.fill_id AND l.g = g.g
