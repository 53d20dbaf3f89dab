-- Countries used by the newest active fill with their first English label, by id.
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
)
SELECT DISTINCT c.country, f.label
FROM human_country c JOIN latest l ON c.fill_id = l.fill_id
JOIN first_labels f ON f.qid = c.country AND f.lang = 'en'
ORDER BY c.country
