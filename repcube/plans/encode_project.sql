-- Distinct link codes of the newest active fill with their project id (null when unknown).
WITH latest AS (
    SELECT fill_id FROM fills WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC LIMIT 1
)
SELECT DISTINCT s.sitelink, p.id AS project_id
FROM human_sitelink s JOIN latest l ON s.fill_id = l.fill_id
LEFT JOIN projects p ON p.code = s.sitelink
