-- One label per (type, src, lang): smallest-id non-null label, project rows ranked first.
WITH rows AS (
    SELECT 'project' AS type, code AS src, 'en' AS lang, label, 0 AS rnk, id FROM projects
    UNION ALL
    SELECT type, src, lang, label, 1, id FROM label_misc
)
SELECT type, src, lang,
       (SELECT r2.label FROM rows r2
        WHERE r2.type = k.type AND r2.src = k.src AND r2.lang = k.lang AND r2.label IS NOT NULL
        ORDER BY r2.rnk, r2.id LIMIT 1) AS label
FROM (SELECT DISTINCT type, src, lang FROM rows) k
