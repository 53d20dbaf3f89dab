-- Rows a retention run (as of 2021-03-01, 90 days, 5 fills) would delete, per fill and table.
WITH latest AS (
    SELECT fill_id FROM fills WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC LIMIT 1
),
chosen AS (
    SELECT fill_id FROM fills
    WHERE fill_id IN (SELECT fill_id FROM humans)
      AND fill_date < DATE '2021-03-01' - INTERVAL 90 DAY
      AND fill_id <> (SELECT fill_id FROM latest)
    ORDER BY fill_date, fill_id LIMIT 5
),
tables(table_name) AS (VALUES ('humans'), ('human_country'), ('human_occupation'), ('human_sitelink')),
counts AS (
    SELECT fill_id, 'humans' AS table_name, count(*) AS n FROM humans GROUP BY fill_id
    UNION ALL SELECT fill_id, 'human_country', count(*) FROM human_country GROUP BY fill_id
    UNION ALL SELECT fill_id, 'human_occupation', count(*) FROM human_occupation GROUP BY fill_id
    UNION ALL SELECT fill_id, 'human_sitelink', count(*) FROM human_sitelink GROUP BY fill_id
)
SELECT c.fill_id, t.table_name, coalesce(n.n, 0) AS rows
FROM chosen c CROSS JOIN tables t
LEFT JOIN counts n ON n.fill_id = c.fill_id AND n.table_name = t.table_name
