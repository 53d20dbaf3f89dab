-- Per project and gender, the 50 people with the most links elsewhere that the project lacks.
WITH latest AS (
    SELECT fill_id FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC
    LIMIT 1
),
persons AS (
    SELECT qid, max(gender) AS gender FROM humans WHERE fill_id = (SELECT fill_id FROM latest) GROUP BY qid HAVING max(gender) IS NOT NULL
),
all_links AS (SELECT DISTINCT human_id AS qid, sitelink AS project FROM human_sitelink WHERE fill_id = (SELECT fill_id FROM latest)),
linked AS (SELECT p.qid, p.gender, count(*) AS links FROM persons p JOIN all_links a ON a.qid = p.qid GROUP BY ALL),
codes AS (SELECT DISTINCT project FROM all_links),
lacking AS (
    SELECT c.project, l.gender AS bias_value, l.qid, l.links,
           row_number() OVER (PARTITION BY c.project, l.gender ORDER BY l.links DESC, l.qid) AS position
    FROM codes c CROSS JOIN linked l
    WHERE NOT EXISTS (SELECT 1 FROM all_links a WHERE a.qid = l.qid AND a.project = c.project)
),
labels AS (
    SELECT qid, label FROM (
        SELECT qid, label, row_number() OVER (PARTITION BY qid ORDER BY fill_id NULLS FIRST, encode(label)) AS n
        FROM entity_labels WHERE lang = 'en' AND label IS NOT NULL
    ) WHERE n = 1
)
SELECT project, bias_value, CAST(position AS INTEGER) AS position, qid, links, label
FROM lacking LEFT JOIN labels USING (qid)
WHERE position <= 50
