-- Entries of the front-end maps: used countries and known projects with English labels.
WITH latest AS (
    SELECT fill_id FROM fills WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC LIMIT 1
),
first_labels AS (
    SELECT qid, lang, label, fill_id FROM (
        SELECT qid, lang, label, fill_id,
               row_number() OVER (PARTITION BY qid, lang ORDER BY fill_id ASC NULLS FIRST, label ASC) AS rn
        FROM entity_labels WHERE label IS NOT NULL
    ) WHERE rn = 1
),
project_labels AS (
    SELECT src AS code, arg_min_null(label, id) AS label
    FROM label_misc WHERE type = 'project' AND lang = 'en' GROUP BY src
)
SELECT DISTINCT 'citizenship' AS map, CAST(c.country AS VARCHAR) AS code, f.label
FROM human_country c JOIN latest l ON c.fill_id = l.fill_id
JOIN first_labels f ON f.qid = c.country AND f.lang = 'en'
UNION ALL
SELECT 'project', p.code, pl.label
FROM projects p JOIN project_labels pl ON pl.code = p.code
